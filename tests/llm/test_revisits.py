"""Tests for WARC parsing and revisit resolution on synthetic archives, some deliberately corrupt."""

import gzip

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    collect_sorted_by_id,
    create_documents_df,
    with_conflicting_columns,
)
from tillstar.llm.revisits import canonicalize_url, resolve_revisits
from tillstar.llm.warc import parse_archives, read_warc, iter_records

NOT_MODIFIED_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def make_warc_record(
    warc_type: str, record_id: str, host: str, day, block: bytes, *fields: str
) -> bytes:
    header_lines = [
        "WARC/1.1",
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {host and f'http://{host}'}",
        f"WARC-Date: 2024-01-{day:0>2}T00:00:00Z",
        *fields,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*header_lines, "", ""]).encode() + block + b"\r\n\r\n"


def make_response_record(
    record_id: str, host: str, day, *headers: str, status=200, body=None, fields=()
) -> bytes:
    header_bytes = "\r\n".join([f"HTTP/1.1 {status} Any", *headers, "", ""]).encode()
    block = header_bytes + (record_id.encode() if body is None else body)
    return make_warc_record("response", record_id, host, day, block, *fields)


def make_revisit_record(
    record_id: str, host: str, day, *headers: str, fields=()
) -> bytes:
    header_bytes = "\r\n".join(["HTTP/1.1 304 Not Modified", *headers, "", ""]).encode()
    return make_warc_record(
        "revisit", record_id, host, day, header_bytes, NOT_MODIFIED_HEADER, *fields
    )


def parse_and_resolve_revisits(spark, *archives: bytes | None):
    archives_df = spark.createDataFrame(
        [(content,) for content in archives], "content binary"
    )
    return resolve_revisits(
        with_conflicting_columns(parse_archives(archives_df), "url", "response")
    )


def test_canonicalizes_equivalent_urls(spark):
    cases = {
        "HTTP://user@Site.Test:80": "http://site.test/",
        "<https://site.test.:443/A?b=2&utm_source=x&a=1#top>": "https://site.test/A?a=1&b=2",
        "https://site.test:80/?utm_medium=y": "https://site.test:80/",
        "http://site.test/%7Eme/a%2fb?q=%c3%a9%41": "http://site.test/~me/a%2Fb?q=%C3%A9A",
        "http://site.test/%2541/100%/%zz%0a": "http://site.test/%2541/100%/%zz%0A",
        "http://site.test/a/b/../../../c/./d//e?x=/../": "http://site.test/c/d//e?x=/../",
        "http://site.test/a/b/%2e%2E": "http://site.test/a/",
        "http://site.test/..a/.../.": "http://site.test/..a/.../",
        "dns:site.test": None,
        "": None,
        None: None,
    }
    urls_df = create_documents_df(spark, list(cases)).withColumn(
        "url", canonicalize_url(col("text"))
    )
    assert [row.url for row in collect_sorted_by_id(urls_df)] == list(cases.values())


def test_recovers_readable_records_from_corrupt_archives():
    inner_record = make_response_record("inner", "a", 1)
    outer_record = make_response_record(
        "outer", "a", 1, "Folded: one", "\ttwo", body=b"\xff\0\r\n" + inner_record
    )
    complete, partial = iter_records(b"junk\r\n" + outer_record + outer_record[:-30])
    assert complete.body == b"\xff\0\r\n" + inner_record and complete.http_headers == [
        ("Folded", "one two")
    ]
    assert (complete.truncated, partial.truncated) == (False, True)
    records = iter_records(
        gzip.compress(outer_record) + gzip.compress(outer_record)[:40]
    )
    assert [record.warc_type for record in records] == ["response", "unreadable"]
    for length in b"x", b"9" * 18:
        [bad_length_record] = iter_records(b"WARC/1.0\nContent-Length: " + length)
        assert bad_length_record.truncated


def test_resolves_revisit_to_latest_prior_complete_response(spark, as_if_large):
    digest_header = "WARC-Payload-Digest: sha1:A"
    archived_records = [
        make_response_record("a1", "a", 1, 'ETag: "1"'),
        make_response_record("a3", "a", 3, 'ETag: "3"', "Last-Modified: then"),
        make_response_record("a3", "a", 3, 'ETag: "3"', "Last-Modified: then"),
        make_response_record("error", "a", 4, status=500),
        make_response_record("cut", "a", 4, fields=["WARC-Truncated: length"]),
        make_response_record("b-low", "b", 1),
        make_response_record("b-top", "b", 1, fields=[digest_header], body=b""),
        make_response_record("undated", "c", "xx"),
        make_response_record("nowhere", "", 1),
        make_warc_record(
            "revisit",
            "other-profile",
            "a",
            9,
            b"",
            "WARC-Profile: identical-payload-digest",
        ),
    ]
    mismatch = "validator_mismatch"
    cases = {
        make_revisit_record("0", "A:80/#x", 2, 'etag: W/"1"'): (
            "resolved",
            "etag",
            "a1",
            b"a1",
        ),
        make_revisit_record("1", "a", 3, 'ETag: "1"'): (
            "resolved",
            "etag",
            "a1",
            b"a1",
        ),
        make_revisit_record("2", "a", 5, "Last-Modified: then"): (
            "resolved",
            "last_modified",
            "a3",
            b"a3",
        ),
        make_revisit_record("3", "a", 5, 'ETag: "1"', "Last-Modified: then"): (
            mismatch,
            "etag",
            "a3",
            None,
        ),
        make_revisit_record("4", "b", 2, fields=[digest_header]): (
            "resolved",
            "payload_digest",
            "b-top",
            b"",
        ),
        make_revisit_record("5", "b", 2, 'ETag: "9"'): (mismatch, None, "b-top", None),
        make_warc_record("revisit", "6", "a", 9, b"", NOT_MODIFIED_HEADER): (
            "resolved",
            None,
            "a3",
            b"a3",
        ),
        make_revisit_record("7", "c", 2): ("no_earlier_response", None, None, None),
        make_revisit_record("8", "", 2): ("no_url_or_date", None, None, None),
        make_revisit_record("9", "a", "xx"): ("no_url_or_date", None, None, None),
    }
    results = collect_sorted_by_id(
        parse_and_resolve_revisits(
            spark, b"".join(archived_records), *cases, None, b""
        ),
        "record_id",
    )
    outcomes = [
        (row.outcome, row.validated_by, row.response_id, row.body) for row in results
    ]
    assert outcomes == list(cases.values())


def test_empty_revisit_body_digest_is_not_used_as_validator(spark):
    empty_digest_fields = ["WARC-Payload-Digest: sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"]
    response = make_response_record(
        "r", "a", 1, 'ETag: "1"', fields=["WARC-Payload-Digest: sha1:A"]
    )
    revisits = (
        make_revisit_record(etag, "a", 2, f'ETag: "{etag}"', fields=empty_digest_fields)
        for etag in "12"
    )
    results = collect_sorted_by_id(
        parse_and_resolve_revisits(spark, response, *revisits), "record_id"
    )
    outcomes = [(row.outcome, row.validated_by) for row in results]
    assert outcomes == [("resolved", "etag"), ("validator_mismatch", "etag")]


def test_compares_digests_only_when_algorithm_and_encoding_match(spark):
    def make_digest_fields(value: str) -> list[str]:
        return [f"WARC-Payload-Digest: {value}"]

    response = make_response_record(
        "r", "a", 1, 'ETag: "1"', fields=make_digest_fields("sha1:" + "A" * 32)
    )
    cases = {
        "SHA-1:" + "a" * 32: ("resolved", "payload_digest"),
        "sha1:" + "B" * 32: ("validator_mismatch", "payload_digest"),
        "sha1:" + "0" * 40: ("resolved", "etag"),
        "sha256:" + "A" * 52 + "====": ("resolved", "etag"),
        "": ("resolved", "etag"),
    }
    revisits = (
        make_revisit_record(
            str(index), "a", 2, 'ETag: "1"', fields=make_digest_fields(value)
        )
        for index, value in enumerate(cases)
    )
    results = collect_sorted_by_id(
        parse_and_resolve_revisits(spark, response, *revisits), "record_id"
    )
    assert [(row.outcome, row.validated_by) for row in results] == list(cases.values())


def test_blank_etags_do_not_mask_last_modified_mismatch(spark):
    response = make_response_record("r", "a", 1, "ETag:", "Last-Modified: then")
    [result] = parse_and_resolve_revisits(
        spark, response, make_revisit_record("v", "a", 2, "ETag:", "Last-Modified: now")
    ).collect()
    assert (result.outcome, result.validated_by) == (
        "validator_mismatch",
        "last_modified",
    )


def test_skips_interim_responses_when_final_response_exists():
    interim = (
        b"HTTP/1.1 100 Continue\r\n\r\nHTTP/1.1 103 Early Hints\r\nLink: </a>\r\n\r\n"
    )
    body = b"HTTP/1.1 404 is what this page explains"
    final = b"HTTP/1.1 200 OK\r\nAge: 1\r\n\r\n" + body
    [record] = iter_records(make_warc_record("response", "r", "a", 1, interim + final))
    assert (record.http_status, record.http_headers, record.body) == (
        200,
        [("Age", "1")],
        body,
    )
    [interim_only] = iter_records(make_warc_record("response", "r", "a", 1, interim))
    assert (interim_only.http_status, interim_only.body) == (103, b"")


def test_only_permitted_headers_are_merged(spark, tmp_path):
    old_headers = (
        "Content-Length: 5000000",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "X-Hop: old",
        "Server: s",
    )
    new_headers = (
        "content-length: 0",
        "set-cookie: c",
        "Connection: close, X-Hop",
        "X-Hop: new",
        "Age: 1",
    )
    response = make_response_record("r", "a", 1, *old_headers, body=bytes(5_000_000))
    (tmp_path / "old.warc.gz").write_bytes(gzip.compress(response))
    (tmp_path / "new.warc").write_bytes(make_revisit_record("v", "a", 2, *new_headers))
    (resolved,) = resolve_revisits(read_warc(spark, str(tmp_path))).collect()
    merged_headers = [": ".join(header) for header in resolved.http_headers]
    assert merged_headers == [
        old_headers[0],
        "X-Hop: old",
        "Server: s",
        "set-cookie: c",
        "Age: 1",
    ]
    assert resolved.body == bytes(5_000_000)


@pytest.mark.usefixtures("as_if_large")
def test_resolves_skewed_url_spanning_all_partitions(spark):
    revisits = b"".join(
        make_revisit_record(str(day), "hot", day) * 40 for day in range(1, 29)
    )
    resolved_df = parse_and_resolve_revisits(
        spark,
        make_response_record("early", "hot", 2)
        + make_response_record("late", "hot", 25),
        revisits,
    )
    counts = dict(resolved_df.groupBy("response_id").count().collect())
    assert counts == {None: 2 * 40, "early": 23 * 40, "late": 3 * 40}


def test_empty_input_returns_no_rows(spark):
    assert parse_and_resolve_revisits(spark).collect() == []
