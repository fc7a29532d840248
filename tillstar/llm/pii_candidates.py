"""Proposing the spans of a text that may be personal data, with built-in expressions alone.

Every pattern takes time in proportion to the text. Repeats are possessive or bounded, and a match
may not start inside a run that has just failed, so no input makes a pattern crawl or overflow.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    ifnull,
    isnotnull,
    left,
    length,
    lit,
    md5,
    posexplode,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
)

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "secret")

_CONTEXT_BEFORE, _CONTEXT_AFTER = 32, 8
_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Words that announce each kind, and words that announce a harmless number.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|write|contact|reach",
    "ip": "ip|ipv6|address|host|client|server",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": "call|phone|tel|telefon|mobile|cell|fax|dial",
    "ssn": "ssn|social security",
    "secret": "token|secret|password|passwd|key|apikey|bearer",
}
_NON_PII_KEYWORDS = (
    "order|invoice|isbn|serial|tracking|version|commit|sha[0-9]*|md5|checksum|total"
)


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(number: Column) -> Column:
    """0 for a string of digits whose check digit is right."""

    def weigh(digit: Column, place: Column) -> Column:
        return when(
            place % 2 == 1, translate(digit, "123456789", "246813579")
        ).otherwise(digit)

    weighed = transform(regexp_extract_all(reverse(number), lit("[0-9]"), 0), weigh)
    return (
        aggregate(weighed, lit(0), lambda total, digit: total + digit.cast("int")) % 10
    )


def _is_card_number(value: Column) -> Column:
    return length(extract_digits(value)).between(13, 19) & (
        luhn_remainder(extract_digits(value)) == 0
    )


class CandidateGenerator(NamedTuple):
    """A pattern, a cheaper one that any text with a match has, and what makes a match certain."""

    kind: str
    pattern: str
    hint: str = "[0-9]"
    is_certain: Callable[[Column], Column] = lambda value: lit(False)


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        is_certain=lambda value: lit(True),
    ),
    CandidateGenerator(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        is_certain=lambda value: value.rlike(rf"^{_OCTET}(\.{_OCTET}){{3}}$"),
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", is_certain=_is_card_number),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        is_certain=lambda value: length(extract_digits(value)).between(9, 15),
    ),
    CandidateGenerator(
        "email",
        r"(?<![\w.+-])[\w.+-]{1,64}+(?: ?[\[(]at[\])] ?| at )"
        r"(?:[\w-]{1,63}+(?: ?[\[(]dot[\])] ?| dot )){1,4}[A-Za-z]{2,24}\b",
        hint=r"dot[ \])]",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        hint=":",
    ),
    CandidateGenerator(
        "card", r"[0-9](?<!\w.)(?:[0-9]{3}(?:[ .-][0-9]{4}){3}|[0-9]{12,18})(?!\w)"
    ),
    CandidateGenerator("phone", r"[(0-9](?<![\w+].)[0-9][0-9 ()./-]{4,15}[0-9](?!\w)"),
    CandidateGenerator(
        "ssn", r"[0-9](?<![\w-].)[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"
    ),
    CandidateGenerator("secret", r"(?<![\w-])(?=[\w-]{20})[A-Za-z_-]*+[0-9][\w-]*+"),
    # Ends after its last group, where the first phone pattern runs on into a following number.
    CandidateGenerator(
        "phone",
        r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{2,4})(?:[ .-]?[0-9]{3,4}){2}(?![0-9])",
        hint=r"\+",
    ),
)


def text_key() -> Column:
    """Equal for equal texts, which then share their spans."""
    return unhex(md5(ifnull("text", lit(""))))


def generate_candidate_spans(docs: DataFrame) -> DataFrame:
    """The matches of all generators in each distinct ``text``; those of different ones may overlap.

    Gives ``key``, ``generator``, ``kind``, ``start`` and ``end`` in code points, the ``value``, the
    text just ``before`` and ``after`` it, and whether it ``is_base``, certain by its format alone.
    """
    hints = sorted({generator.hint for generator in CANDIDATE_GENERATORS})
    hinted = docs.select("text", array(*map(col("text").rlike, hints)).alias("hints"))
    scans = (
        when(col("hints")[hints.index(generator.hint)], _scan(generator.pattern))
        for generator in CANDIDATE_GENERATORS
    )
    matches = (
        hinted.select(text_key().alias("key"), array(*scans).alias("scans"))
        .select("key", posexplode_outer("scans").alias("generator", "scan"))
        .where(size("scan.value") > 0)
        .select("key", "generator", "scan.*")
        .withColumn("next_gap", F.slice("gap", 2, size("value")))
        .select("key", "generator", posexplode(arrays_zip("value", "gap", "next_gap")))
        .where(isnotnull("col.value"))
        .select(
            "key",
            "generator",
            "pos",
            "col.value",
            (length("col.gap") + length("col.value")).alias("advance"),
            right("col.gap", lit(_CONTEXT_BEFORE)).alias("before"),
            left("col.next_gap", lit(_CONTEXT_AFTER)).alias("after"),
        )
    )
    # Copies collapse before the shuffle, so a window holds the matches of one text only.
    end = F.sum("advance").over(Window.partitionBy("key", "generator").orderBy("pos"))
    placed = matches.distinct().repartition("key").withColumn("end", end)
    described = {
        "start": col("end") - length("value"),
        "kind": _dispatch_by_generator(lambda generator: lit(generator.kind)),
        "is_base": _dispatch_by_generator(
            lambda generator: generator.is_certain(col("value"))
        ),
    }
    return placed.withColumns(described).drop("pos", "advance")


def span_features() -> dict[str, Column]:
    """The format and the context of a row of ``propose_spans``, as numbers."""
    value, before = col("value"), col("before")

    def follows(words: str) -> Column:
        return before.rlike(f"(?i)(?<![a-z])({words})(?![a-z])")

    features = {
        "proposed_by": col("generator"),
        "n_characters": length(value),
        "n_digits": length(extract_digits(value)),
        "n_groups": regexp_count(value, lit("[A-Za-z0-9]+")),
        "first_group": length(regexp_extract(value, "[A-Za-z0-9]+", 0)),
        "last_group": length(regexp_extract(reverse(value), "[A-Za-z0-9]+", 0)),
        "has_bracket": value.rlike(r"[\[(]"),
        "has_blank": value.contains(" "),
        "leading_zero": value.startswith("0"),
        "passes_luhn": _is_card_number(value),
        "is_announced": _dispatch_by_generator(
            lambda generator: follows(_CONTEXT_KEYWORDS[generator.kind])
        ),
        "is_called_harmless": follows(_NON_PII_KEYWORDS),
        "is_assigned": before.rlike(r"""[=:] *["']?\z"""),
        "continues_number": before.rlike(r"[0-9][ ().,/-]{0,2}\z"),
        "number_continues": col("after").rlike(r"^[ .,:/-]?[0-9]"),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _scan(pattern: str) -> Column:
    """The matches and the gaps around them, whose lengths add up to the matches' positions."""
    values = regexp_extract_all("text", lit(pattern), 0)
    return struct(values.alias("value"), split("text", pattern).alias("gap"))


def _dispatch_by_generator(of: Callable[[CandidateGenerator], Column]) -> Column:
    numbered = enumerate(CANDIDATE_GENERATORS)
    cases = (when(col("generator") == number, of(each)) for number, each in numbered)
    return coalesce(*cases)
