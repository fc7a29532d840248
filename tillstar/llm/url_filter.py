"""Rule-based URL filtering, with two character-level language models as a fallback.

One model is trained on allowed URLs and the other on blocked URLs. Each is a variable-order Markov
model with Witten-Bell smoothing, which weights longer contexts by how well the counts support them.
A URL's score is its mean log-likelihood ratio per character, calibrated to a probability.
The models are joined as tables, never broadcast or pruned, so they scale with the crawl.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    greatest,
    ifnull,
    isnotnull,
    least,
    left,
    length,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    sequence,
    sort_array,
    struct,
    translate,
    try_divide,
    when,
    xxhash64,
)

from tillstar.llm.inputs import read_table
from tillstar.llm.keys import join_lookup
from tillstar.llm.tasks import staged
from tillstar.operators.groups import skew_join, with_group_aggregates
from tillstar.sources.workspace import materialize

ALLOW, BLOCK = VERDICTS = "allow", "block"

_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_CALIBRATION_MODULUS = 5
_RATIO_LIMIT, _RATIO_DIGITS = 20, 3


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


STANDARD_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the lowercased host and the path, both empty if the URL is null or lacks ``://``."""
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    lowercase_host = translate(host, ascii_uppercase, ascii_lowercase)
    return ifnull(lowercase_host, lit("")), ifnull(path, lit(""))


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest match's ``rule`` and ``verdict``, or null. Ties go to the earlier rule."""
    matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    examples: DataFrame | None = None,
    min_probability: float = 0.5,
    context: int = 4,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``p_allow`` per ``url``.

    Training data comes from all URLs that match a rule, plus ``examples`` (``url``, ``verdict``).
    A URL with no matching rule is allowed if ``p_allow`` is at least ``min_probability``.
    If there are too few examples for calibration, ``p_allow`` is 0.5 for every URL.

    Null URLs are scored as empty strings, and long URLs are not truncated. Duplicate URLs count
    once in training and get the same verdict. URLs that differ only in digits or case share a
    score but count as separate training examples. Empty input produces empty output, and existing
    columns with the same names as the output columns are overwritten.
    """
    host, path = extract_host_and_path(col("url"))
    parsed_pages = pages.withColumns({"host": host, "path": path})
    rule_match = match_longest_rule(col("host"), col("path"), rules)
    urls = parsed_pages.select("url", rule_match.verdict.alias("verdict"))
    if examples is not None:
        urls = urls.union(examples.select("url", "verdict"))
    example = when(isnotnull("verdict"), ifnull("url", lit("")))
    labelled = urls.select(
        _normalize_url().alias("key"), "verdict", example.alias("example")
    )

    def add_verdict(df: DataFrame, score: Column) -> DataFrame:
        prediction = when(score.p_allow >= min_probability, ALLOW).otherwise(BLOCK)
        decision = {
            "rule": rule_match.rule,
            "verdict": ifnull(rule_match.verdict, prediction),
        }
        return df.withColumns(
            decision | {"log_ratio": score.log_ratio, "p_allow": score.p_allow}
        )

    return join_lookup(
        parsed_pages, _normalize_url(), score_strings(labelled, context), add_verdict
    )


@staged
def score_strings(labelled: DataFrame, context: int = 4) -> DataFrame:
    """Train on rows with a ``verdict`` and return ``log_ratio`` and ``p_allow`` for each ``key``.

    One fifth of the keys, selected by hash, is held out for calibration. Training and calibration
    count each distinct row once, so an extra column can distinguish examples that share a key.
    """
    weights = [
        count_if(col("verdict") == verdict).alias(verdict) for verdict in VERDICTS
    ]
    is_calibration = pmod(xxhash64("key"), _CALIBRATION_MODULUS) == 0
    strings = materialize(
        labelled.distinct()
        .groupBy("key")
        .agg(*weights)
        .withColumns(
            {"number": monotonically_increasing_id(), "calibrates": is_calibration}
        )
    )
    padded = concat(lit(_START * context), "key", lit(_END))
    ngram_array = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{context + 1}}}))."), 1)
    num_partitions = int(labelled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ngrams = strings.repartition(num_partitions, "number").withColumn(
        "gram", explode(ngram_array)
    )
    is_training = (~col("calibrates")).cast("long")
    training_counts = (
        F.sum(col(verdict) * is_training).alias(verdict) for verdict in VERDICTS
    )
    ratios = _compute_ngram_log_ratios(
        materialize(ngrams.groupBy("gram").agg(*training_counts)), context
    )
    # Decimal addition is order-independent, so a rerun cannot change a verdict.
    mean_log_ratio = avg(col("ratio").cast("decimal(12, 8)")).cast("double")
    scored = materialize(
        ngrams.select("number", "gram")
        .join(materialize(ratios), "gram")
        .groupBy("number")
        .agg(mean_log_ratio.alias("log_ratio"))
        .join(strings, "number")
    )
    slope, intercept = _fit_platt_scaling(scored.where("calibrates"))
    p_allow = 1 / (1 + exp(-(slope * col("log_ratio") + intercept)))
    return scored.select("key", "log_ratio", p_allow.alias("p_allow"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page URL using the standard rules, falling back to the models."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return classify_urls(pages).drop("url")


def _normalize_url() -> Column:
    """Normalize ``url`` for the models: lowercase ASCII letters and replace each digit with 0."""
    url = ifnull("url", lit(""))
    return translate(url, ascii_uppercase + "123456789", ascii_lowercase + "0" * 9)


def _compute_ngram_log_ratios(ngram_counts: DataFrame, context: int) -> DataFrame:
    """Compute the allow/block log-probability ``ratio`` of the last character of each ``gram``."""
    lengths = ngram_counts.withColumn(
        "length", explode(sequence(lit(1), lit(context + 1)))
    )
    suffixes = lengths.withColumn("suffix", right("gram", "length"))
    counts = suffixes.groupBy("suffix").agg(
        *(F.sum(verdict).alias(verdict) for verdict in VERDICTS)
    )
    suffix_stats = with_group_aggregates(
        counts.withColumn("context", left("suffix", length("suffix") - 1)),
        "context",
        *(F.sum(verdict).alias(f"{verdict}_total") for verdict in VERDICTS),
        *(count_if(col(verdict) > 0).alias(f"{verdict}_kinds") for verdict in VERDICTS),
    ).drop("context")
    level = struct("length", *suffix_stats.columns)
    levels = (
        skew_join(suffixes.select("gram", "length", "suffix"), suffix_stats, "suffix")
        .groupBy("gram")
        .agg(sort_array(collect_list(level)).alias("levels"))
    )
    return levels.select(
        "gram",
        log(_witten_bell_probability(ALLOW) / _witten_bell_probability(BLOCK)).alias(
            "ratio"
        ),
    )


def _witten_bell_probability(verdict: str) -> Column:
    """Return the Witten-Bell smoothed probability under the model for ``verdict``.

    Each context weights the lower-order estimate by its number of distinct following characters.
    """

    def interpolate(backoff_prob: Column, level: Column) -> Column:
        total = level[f"{verdict}_total"]
        num_distinct = level[f"{verdict}_kinds"]
        return ifnull(
            try_divide(
                level[verdict] + num_distinct * backoff_prob, total + num_distinct
            ),
            backoff_prob,
        )

    return aggregate("levels", lit(_UNSEEN_CHAR_PROBABILITY), interpolate)


def _fit_platt_scaling(calibration_df: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling (Platt, 1999) on a bounded histogram and return the slope and intercept."""
    clipped = greatest(lit(-_RATIO_LIMIT), least(lit(_RATIO_LIMIT), "log_ratio"))
    bins = (
        calibration_df.groupBy(F.round(clipped, _RATIO_DIGITS)).sum(*VERDICTS).collect()
    )
    ratios, allowed, blocked = np.array(sorted(bins), float).reshape(-1, 3).T
    if not allowed.any() or not blocked.any():
        return 0.0, 0.0
    # Smooth the targets to keep the weights finite when the classes are perfectly separable.
    targets = allowed * (allowed.sum() + 1) / (allowed.sum() + 2) + blocked / (
        blocked.sum() + 2
    )
    features = np.column_stack([ratios, np.ones(len(ratios))])
    counts = allowed + blocked

    def loss(weights: np.ndarray) -> float:
        return (
            counts @ np.logaddexp(0, features @ weights) - targets @ features @ weights
        )

    weights = np.zeros(2)
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - counts * probs))
        weights = min(
            (weights + step / 4**backtracks for backtracks in range(8)), key=loss
        )
    return float(weights[0]), float(weights[1])
