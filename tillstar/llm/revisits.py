"""Resolve a crawl's "not modified" revisit records to the content of earlier responses."""

import hashlib
from base64 import b16encode, b32encode

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    char,
    coalesce,
    col,
    concat,
    conv,
    get,
    ifnull,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from tillstar.llm.keys import split_by_bloom_filter
from tillstar.llm.tasks import staged
from tillstar.operators.groups import skew_join
from tillstar.operators.ordered import range_sort, last_before
from tillstar.sources.workspace import materialize

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"

# Headers that a 304 must not update (RFC 9111): hop-by-hop headers, and those needed to interpret
# the stored body.
PROTECTED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

_URL_PATTERN = r"^\s*<?([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#>\s]+)([^?#>]*)(?:\?([^#>]*))?"
_DEFAULT_PORT_PATTERN = r"^(http://.*?)\.?(?::80|:)?$|^(https://.*?)\.?(?::443|:)?$"
_TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_\w+|gclid|fbclid)(=|$)|^$"
# The payload digests of an empty body, in upper case and without padding.
_EMPTY_DIGESTS = [
    f"{algorithm}:{encode(hashlib.new(algorithm).digest()).decode().rstrip('=')}"
    for algorithm in ("SHA1", "SHA256")
    for encode in (b16encode, b32encode)
]


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it lacks a scheme or host.

    The scheme and host are lowercased, and an empty path becomes ``/``. User info, default port,
    fragment and tracking parameters are dropped, and the remaining query parameters are sorted.
    Percent-encoding and the segments ``.`` and ``..`` are normalised as in RFC 3986.
    """
    scheme, host, path, query = (
        regexp_extract(url, _URL_PATTERN, group) for group in range(1, 5)
    )
    origin = regexp_replace(lower(concat(scheme, host)), _DEFAULT_PORT_PATTERN, "$1$2")
    params = split(_normalize_percent_encoding(query), "&")
    filtered_params = F.filter(
        params, lambda param: ~param.rlike(_TRACKING_PARAMETER_PATTERN)
    )
    query_string = regexp_replace(
        array_join(sort_array(filtered_params), "&"), "^(?=.)", "?"
    )
    encoded_path = _normalize_percent_encoding(regexp_replace(path, "^$", "/"))
    resolved_path = transform(array(encoded_path), _remove_dot_segments)[0]
    return when(url.rlike(_URL_PATTERN), concat(origin, resolved_path, query_string))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the records read by ``warc``.

    Each is joined to the latest strictly earlier full response (status 200, not truncated) with
    the same canonical ``url``. The ``outcome`` is

    * ``resolved``, with the stored ``body`` and the stored ``http_headers`` updated by the revisit;
    * ``validator_mismatch``, if the revisit's validators cannot be matched to the response;
    * ``no_earlier_response``; or
    * ``no_url_or_date``, if either is null or invalid.

    ``validated_by`` is the strongest validator present on both records: payload digest, ETag, or
    Last-Modified. The digest of an empty body is ignored, since crawlers record it for the 304
    itself. Blank values are also ignored, and digests with different algorithms or encodings are
    not compared. A revisit with no validators is assumed to match.

    Ties on response date are broken by the highest ``record_id``. Responses are deduplicated, but
    duplicate revisits each produce a row. Empty input returns an empty result, and extra columns
    are ignored. Only the required bodies are shuffled, and one URL may span many tasks.
    """
    revisits = _asof_join_responses(records)
    responses = records.where(_is_full_response()).select(
        _record_key().alias("response"),
        struct("payload_digest", "http_headers", "body").alias("old"),
    )
    candidates, _ = split_by_bloom_filter(
        responses, col("response"), revisits.select("response")
    )
    joined = skew_join(
        revisits, candidates.dropDuplicates(["response"]), "response", "left"
    )
    revisit, stored = col("new"), col("old")
    validated = joined.withColumns(
        {
            "asked": _get_cache_validators(revisit),
            "known": _get_cache_validators(stored),
        }
    )
    validated = validated.withColumn(
        "check", _compare_validators(col("asked"), col("known"))
    )
    outcome = (
        when(isnull("url") | isnull("warc_date"), "no_url_or_date")
        .when(isnull("response"), "no_earlier_response")
        .when(~col("check.agrees"), "validator_mismatch")
        .otherwise("resolved")
    )
    is_resolved = col("outcome") == "resolved"
    return validated.withColumn("outcome", outcome).select(
        "identity.record_id",
        "url",
        "warc_date",
        "outcome",
        "check.validated_by",
        col("response.record_id").alias("response_id"),
        col("response.warc_date").alias("response_date"),
        when(
            is_resolved, merge_headers(stored.http_headers, revisit.http_headers)
        ).alias("http_headers"),
        when(is_resolved, stored.body).alias("body"),
    )


def merge_headers(stored: Column, updates: Column) -> Column:
    """Upsert the allowed headers from ``updates`` into ``stored``, appending them at the end."""
    stored, updates = (ifnull(headers, array()) for headers in (stored, updates))
    hop_by_hop_names = split(
        lower(array_join(_get_header_values(updates, "connection"), ",")), r"\s*,\s*"
    )
    allowed_updates = _drop_headers(
        updates, concat(lit(list(PROTECTED_HEADERS)), hop_by_hop_names)
    )
    updated_names = transform(allowed_updates, lambda header: lower(header["name"]))
    return concat(_drop_headers(stored, updated_names), allowed_updates)


@staged
def _asof_join_responses(records: DataFrame) -> DataFrame:
    """As-of join each revisit to the record key of its ``response``, excluding bodies."""
    is_revisit = (col("warc_type") == "revisit") & (
        col("profile").endswith(NOT_MODIFIED_PROFILE) | (col("http_status") == 304)
    )
    events = records.where(is_revisit | _is_full_response()).select(
        canonicalize_url(col("target_uri")).alias("url"),
        "warc_date",
        (col("warc_type") == "response").alias("is_response"),
        _record_key().alias("identity"),
        when(is_revisit, struct("payload_digest", "http_headers")).alias("new"),
    )
    # A unique row id lets even exact duplicates be spread across partitions.
    events_with_id = materialize(
        events.withColumn("number", monotonically_increasing_id())
    )
    sorted_events = range_sort(
        events_with_id, "url", "warc_date", "is_response", "identity", "number"
    )
    is_valid_response = col("is_response") & isnotnull("url") & isnotnull("warc_date")
    joined = last_before(
        sorted_events, ["url"], "response", when(is_valid_response, col("identity"))
    )
    revisits = joined.where(~col("is_response"))
    return revisits.select("identity", "url", "warc_date", "new", "response")


def _normalize_percent_encoding(component: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(chunk: Column) -> Column:
        escape = left(chunk, lit(3))
        suffix = substr(chunk, lit(4))
        decoded = char(conv(substring(chunk, 2, 2), 16, 10).cast("int"))
        normalized = when(decoded.rlike("[A-Za-z0-9._~-]"), decoded).otherwise(
            upper(escape)
        )
        return when(
            chunk.rlike("^%[0-9A-Fa-f]{2}"), concat(normalized, suffix)
        ).otherwise(chunk)

    return array_join(transform(split(component, "(?=%)"), normalize_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    """Remove dot segments from right to left. Each ``..`` cancels the next regular segment."""

    def make_state(skip_count: Column, suffix: Column) -> Column:
        return struct(skip_count.alias("to_cancel"), suffix.alias("kept"))

    def merge_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == ".", acc)
            .when(segment == "..", make_state(acc.to_cancel + 1, acc.kept))
            .when(acc.to_cancel > 0, make_state(acc.to_cancel - 1, acc.kept))
            .otherwise(make_state(acc.to_cancel, concat(lit("/"), segment, acc.kept)))
        )

    terminated_path = regexp_replace(path, r"/\.\.?\z", "$0/")
    segments = reverse(split(substr(terminated_path, lit(2)), "/"))
    resolved_path = aggregate(segments, make_state(lit(0), lit("")), merge_segment).kept
    return when(path.contains("/."), resolved_path).otherwise(path)


def _is_full_response() -> Column:
    is_complete = ~col("truncated").eqNullSafe(True)
    return (col("warc_type") == "response") & (col("http_status") == 200) & is_complete


def _record_key() -> Column:
    """Build a composite key that distinguishes records even if their ids are null or reused."""
    content_hash = xxhash64("target_uri", "payload_digest", "http_headers", "body")
    return struct("record_id", "warc_date", content_hash.alias("content_hash"))


def _get_header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: lower(header["name"]) == name)["value"]


def _drop_headers(headers: Column, names: Column) -> Column:
    def filter_headers(excluded: Column) -> Column:
        return F.filter(
            headers, lambda header: ~array_contains(excluded, lower(header["name"]))
        )

    # Bind the names to a lambda argument so they are evaluated once, not once per header.
    return transform(array(names), filter_headers)[0]


def _get_cache_validators(record: Column) -> Column:
    """Return the validators, strongest first. ETags use weak comparison, as in a conditional GET."""
    etag, last_modified = (
        get(_get_header_values(record.http_headers, name), 0)
        for name in ("etag", "last-modified")
    )
    digest = upper(translate(record.payload_digest, "=-", ""))
    return struct(
        when(~digest.isin("", *_EMPTY_DIGESTS), digest).alias("payload_digest"),
        nullif(regexp_replace(etag, "^W/", ""), lit("")).alias("etag"),
        nullif(last_modified, lit("")).alias("last_modified"),
    )


def _compare_validators(revisit: Column, stored: Column) -> Column:
    def make_result(name: str | None, is_match: Column) -> Column:
        return struct(
            lit(name).cast("string").alias("validated_by"), is_match.alias("agrees")
        )

    comparable = {
        "payload_digest": _digest_format(revisit.payload_digest)
        == _digest_format(stored.payload_digest),
        "etag": revisit.etag.isNotNull() & stored.etag.isNotNull(),
        "last_modified": revisit.last_modified.isNotNull()
        & stored.last_modified.isNotNull(),
    }
    results = (
        when(comparable[name], make_result(name, revisit[name] == stored[name]))
        for name in comparable
    )
    has_no_validators = coalesce(*(revisit[name] for name in comparable)).isNull()
    return coalesce(*results, make_result(None, has_no_validators))


def _digest_format(digest: Column) -> Column:
    """Return the digest's algorithm and length. The length distinguishes Base32 from hex."""
    return concat(substring_index(digest, ":", 1), lit(":"), length(digest))
