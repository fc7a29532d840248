"""Gradient-boosted tree classifier for candidate PII spans, compiled to one SQL expression."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    inline,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from tillstar.llm.pii_candidates import (
    generate_candidate_spans,
    span_features,
    text_key,
)
from tillstar.sources.workspace import materialize, temporary_tables

_CALIBRATION_SPLIT_MODULUS = 4
_DEFAULT_THRESHOLD = 0.5


@dataclass(frozen=True)
class SpanModel:
    """The ensemble margin as SQL over ``span_features``, with a redaction threshold per kind."""

    margin_sql: str
    thresholds: dict[str, float]

    def score(self) -> Column:
        return 1 / (1 + exp(-2 * expr(self.margin_sql)))

    def threshold(self) -> Column:
        cases = (
            when(col("kind") == kind, min_score)
            for kind, min_score in self.thresholds.items()
        )
        return coalesce(*cases, lit(_DEFAULT_THRESHOLD))


def fit_span_model(
    labeled_docs: DataFrame,
    max_examples: int = 100_000,
    num_trees: int = 10,
    max_depth: int = 6,
) -> SpanModel:
    """Fit a model on texts with ground-truth ``spans`` (``kind``, ``start`` and ``end``).

    A candidate is labeled positive if it exactly matches a ground-truth span. At most
    ``max_examples`` candidates are sampled by hash. A quarter of the texts is held out from
    training and used to choose the threshold that maximizes F1 for each kind.
    """
    ground_truth = labeled_docs.select(text_key().alias("key"), inline("spans"))
    join_keys = ["key", "kind", "start", "end"]
    features = span_features()
    examples = (
        generate_candidate_spans(labeled_docs)
        .where(~col("is_base"))
        .join(
            ground_truth.select(*join_keys, lit(1.0).alias("label")).distinct(),
            join_keys,
            "left",
        )
        .orderBy(xxhash64(*join_keys, "generator"))
        .limit(max_examples)
        .select(
            "kind",
            zeroifnull("label").alias("label"),
            (pmod(xxhash64("key"), _CALIBRATION_SPLIT_MODULUS) == 0).alias(
                "calibrates"
            ),
            *(feature.alias(name) for name, feature in features.items()),
        )
    )
    with temporary_tables(labeled_docs.sparkSession):
        examples = materialize(examples)
        training = examples.where(~col("calibrates"))
        if training.isEmpty():
            raise ValueError("the annotated texts hold no uncertain span to learn from")
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        classifier = GBTClassifier(
            maxIter=num_trees, maxDepth=max_depth, stepSize=0.4, seed=0
        )
        margin_sql = _model_to_sql(
            classifier.fit(assembler.transform(training)), list(features)
        )
        score = F.round(SpanModel(margin_sql, {}).score(), 2).alias("score")
        bins = (
            examples.where("calibrates")
            .groupBy("kind", score)
            .agg(F.sum("label").alias("positives"), count("*").alias("size"))
            .collect()
        )
    bins_by_kind = groupby(sorted(bins, reverse=True), lambda row: row.kind)
    return SpanModel(
        margin_sql,
        {
            kind: _find_best_threshold(list(kind_bins))
            for kind, kind_bins in bins_by_kind
        },
    )


def _model_to_sql(model: GBTClassificationModel, feature_names: list[str]) -> str:
    def node_to_sql(lines: Iterator[str], weight: float) -> str:
        line = next(lines).strip()
        if line.startswith("Predict: "):
            return f"{weight * float(line.removeprefix('Predict: '))!r}D"
        feature_index, threshold = re.fullmatch(
            r"If \(feature (\d+) <= (.+)\)", line
        ).groups()
        left_sql = node_to_sql(lines, weight)
        _ = next(lines)
        right_sql = node_to_sql(lines, weight)
        return f"IF({feature_names[int(feature_index)]} <= {threshold}D, {left_sql}, {right_sql})"

    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in model.trees)
    return " + ".join(map(node_to_sql, tree_dumps, model.treeWeights))


def _find_best_threshold(bins: list[Row]) -> float:
    """Return the threshold that maximizes F1, given bins sorted by descending score."""
    total_positives = sum(row.positives for row in bins)
    best = (0.0, _DEFAULT_THRESHOLD)
    true_positives = 0
    predicted_positives = 0
    for row, next_score in zip(bins, [*(next_row.score for next_row in bins[1:]), 0]):
        true_positives = true_positives + row.positives
        predicted_positives = predicted_positives + row.size
        if true_positives:
            best = max(
                best,
                (
                    2 * true_positives / (predicted_positives + total_positives),
                    (row.score + next_score) / 2,
                ),
            )
    return best[1]
