"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)
from tillstar.llm import pii
from tillstar.llm.pii_candidates import generate_candidate_spans
from tillstar.llm.pii_examples import generate_synthetic_annotations
from tillstar.llm.pii_model import fit_span_model


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
    ) % 10 == 0


def find_base_spans(text: str | None) -> list[tuple]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def is_valid(kind: str, value: str) -> bool:
        digits = list(map(int, re.findall("[0-9]", value)))
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and passes_luhn(digits)
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, m)
        for kind, pattern in patterns.items()
        for m in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_annotations(spark))


def test_report_matches_reference_regexes_on_random_texts(
    spark, model, tmp_path, monkeypatch
):
    rng = random.Random(0)
    fragments = (
        "a@b.c",
        "@",
        "x.y",
        "+",
        "+49 ",
        "(030)",
        "1.2",
        ".3",
        ".256",
        ".007",
        "4111",
        "1111",
    )
    fragments += (
        "4111111111111111",
        "555-1234",
        "-",
        " ",
        " ",
        ".",
        "_",
        "é😀",
        "\n",
        "word ",
    )
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)
    ]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(pii, "fit_span_model", lambda annotated: model)
    for row, text in zip(
        collect_sorted_by_id(pii.personal_data_report(spark, str(tmp_path))),
        texts,
        strict=True,
    ):
        spans = find_base_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        kinds = [kind for kind, _, _ in spans]
        counts = list(map(kinds.count, ("email", "ip", "card", "phone")))
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == counts
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans


def test_model_distinguishes_unseen_pii_from_hard_negatives(spark, model):
    pii_cases = {
        "You can call me on (415) 555-0132 tonight": "You can call me on [PHONE] tonight",
        "Her SSN is 078-05-1120.": "Her SSN is [SSN].",
        "paid in 2024 4111111111111111 at the till": "paid in 2024 [CARD] at the till",
        "login from 2001:db8:85a3::8a2e:370:7334 failed": "login from [IP] failed",
        "Mail jane [at] example [dot] org today": "Mail [EMAIL] today",
        'access_token = "a81f3c09be77d2415c6e90ab3f12d874"': 'access_token = "[SECRET]"',
    }
    non_pii_texts = [
        "Your order 4829104857 has shipped",
        "We met on 2021-03-14 at 12:30:45 sharp",
        "Fixed in commit a81f3c09be77d2415c6e90ab3f12d874c0ffee12",
        "The town had 12 345 678 visitors from 1990-2020",
        prose(0),
    ]
    redacted = collect_sorted_by_id(
        pii.redact(create_documents_df(spark, [*pii_cases, *non_pii_texts]), model)
    )
    assert [row.text for row in redacted] == [*pii_cases.values(), *non_pii_texts]


def test_detects_phone_number_followed_by_another_number(spark, model):
    cases = {
        "un. +1 (415) 555-0132 192.168.47.11 et": "un. [PHONE] [IP] et",
        "+44 20 7946 0123 4111111111111111": "[PHONE] [CARD]",
        "alone +1 (415) 555-0132 here": "alone [PHONE] here",
    }
    redacted = collect_sorted_by_id(
        pii.redact(create_documents_df(spark, list(cases)), model)
    )
    assert [row.text for row in redacted] == list(cases.values())


def test_redacts_edge_case_rows(spark, model):
    cases = [
        (1, "\ufeff😀 a@b.co é\ufeff 10.0.0.1", "\ufeff😀 [EMAIL] é\ufeff [IP]"),
        (2, "me@10.0.0.1+x@y.zz.", "[EMAIL][EMAIL]."),
        (2, "me@10.0.0.1+x@y.zz.", "[EMAIL][EMAIL]."),
        (3, None, None),
        (None, "", ""),
    ]
    ids, texts, expected = map(list, zip(*cases))
    docs = with_conflicting_columns(create_documents_df(spark, texts, ids), "spans")
    redacted = collect_sorted_by_id(pii.redact(docs, model))
    assert [row.text for row in redacted] == expected and preserves_conflicting_columns(
        redacted
    )
    assert pii.detect_pii(create_documents_df(spark, []), model).collect() == []


def test_handles_long_runs_and_many_matches_without_truncation(spark, model):
    runs = ["a" * 500_000, "7" * 500_000, "1 " * 200_000]
    runs += ["+1" + "(" * 200_000, "x@" + "y-" * 200_000]
    texts = [f"{run} end@host.test" for run in runs]
    texts += ["é 10.0.0.1, " * 20_000, "a@b" + ".c" * 99_999]
    detections = collect_sorted_by_id(
        pii.detect_pii(create_documents_df(spark, texts), model)
    )
    assert [sum(span.is_base for span in row.spans) for row in detections] == [
        1
    ] * 5 + [20_000, 1]
    assert [row.spans[-1].end for row in detections] == [
        len(text.rstrip(", ")) for text in texts
    ]


def test_candidate_generation_runs_no_python_on_executors(spark, capsys):
    generate_candidate_spans(generate_synthetic_annotations(spark)).explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)
