"""A quality classifier: regularised quadratic discriminant analysis on document features."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tillstar.llm import text_stats
from tillstar.llm.arrays import Ragged, TextBatch
from tillstar.llm.inputs import read_documents, read_table
from tillstar.llm.keys import split_by_bloom_filter
from tillstar.llm.tasks import Batches, Columns, map_batches, map_texts
from tillstar.llm.text_stats import CharacterClass
from tillstar.operators.groups import skew_join

_SHORT_WORD_BYTES = 3
_MIN_VARIANCE = 1e-4


def extract_features(texts: TextBatch) -> np.ndarray:
    """Return one feature vector per text.

    Counts are log-transformed and ratios square-rooted to bring them closer to normality.
    """
    class_counts = text_stats.count_character_classes(texts)
    spans = texts.words
    words = texts.words.hashes
    n_words = np.maximum(words.sizes, 1)
    n_lines = class_counts[:, CharacterClass.LINE_END] + 1
    counts = [
        words.sizes,
        words.sizes / n_lines,
        text_stats.count_word_characters(class_counts) / n_words,
    ]
    ratios = [
        *text_stats.normalize_counts(class_counts).T,
        words.count(spans.ends - spans.starts <= _SHORT_WORD_BYTES) / n_words,
        words.as_sets().sizes / n_words,
        text_stats.count_repeated_words(texts) / n_words,
        text_stats.count_duplicate_lines(texts) / n_lines,
    ]
    return np.column_stack([*np.log1p(counts), *np.sqrt(ratios)])


class Gaussian:
    """A normal density. Its covariance is factored once, so scoring is one matrix product."""

    def __init__(self, mean: np.ndarray, covariance: np.ndarray):
        self.mean = mean
        self.cholesky = np.linalg.cholesky(covariance)
        self._whitening = np.linalg.inv(self.cholesky).T
        self._half_log_determinant = np.log(self.cholesky.diagonal()).sum()

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to a constant shared by all classes."""
        squared_mahalanobis = np.square((features - self.mean) @ self._whitening).sum(
            axis=1
        )
        return -squared_mahalanobis / 2 - self._half_log_determinant


@dataclass(frozen=True)
class QualityModel:
    """Prior log odds of good quality, plus class densities if both classes had training data."""

    prior_log_odds: float
    poor: Gaussian | None = None
    good: Gaussian | None = None

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of good quality for each row from ``extract_features``."""
        log_odds = np.full(len(features), self.prior_log_odds)
        if self.good and self.poor:
            log_odds += self.good.log_density(features) - self.poor.log_density(
                features
            )
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.3, shrinkage: float = 0.1
) -> QualityModel:
    """Fit on all documents with a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards the
    feature variances by ``shrinkage`` (Friedman, 1989), so it is invertible at any sample size.
    Only sums of products are collected to the driver.

    Null ids and other label values are ignored, and labels are deduplicated. If either class has
    no documents, the model scores every text with the smoothed proportion of good documents.
    """
    valid_labels = (
        labels.where(col("quality").isin(0, 1)).select("doc_id", "quality").dropna()
    )
    # Cast ids to string so their hashes match even if the tables use different integer types.
    doc_id_str = col("doc_id").cast("string")
    candidate_docs, _ = split_by_bloom_filter(
        docs, doc_id_str, valid_labels.select(doc_id_str)
    )
    packed_features = map_texts(_extract_packed_features, "row binary").row
    doc_features = candidate_docs.select("doc_id", packed_features.alias("row"))
    examples = skew_join(doc_features, valid_labels.distinct(), "doc_id").select(
        "quality", "row"
    )
    moment_sums = (
        map_batches(
            examples, _compute_partial_moments, "quality int, cell long, value double"
        )
        .groupBy("quality", "cell")
        .sum("value")
    )
    cells = sorted(moment_sums.collect())
    poor_sums, good_sums = (
        [value for label, _, value in cells if label == quality] for quality in (0, 1)
    )
    # The first cell of each class sums the constant feature 1, so it holds the row count.
    prior_log_odds = float(np.log((sum(good_sums[:1]) + 1) / (sum(poor_sums[:1]) + 1)))
    if not poor_sums or not good_sums:
        return QualityModel(prior_log_odds)
    dim = round(len(poor_sums) ** 0.5)
    moments = np.reshape([poor_sums, good_sums], (2, dim, dim))
    return QualityModel(prior_log_odds, *_fit_gaussians(moments, pooling, shrinkage))


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` columns, computed only from the full ``text``.

    Null text is scored as empty text, and duplicate rows get the same score. Empty input returns
    an empty result. Existing columns with the same names are overwritten.
    """
    score = map_texts(
        lambda texts: [model.scores(extract_features(texts))], "score double"
    ).score
    return docs.withColumn("score", score).withColumn(
        "predicted", (col("score") >= 0.5).cast("int")
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model trained without the ``held_out`` third of the labels."""
    docs = read_documents(spark, tables_dir)
    model = fit_quality_model(
        docs, read_table(spark, tables_dir, "labels").where(~_is_held_out())
    )
    scored = score_documents(docs, model)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _extract_packed_features(texts: TextBatch) -> Columns:
    features = np.column_stack([np.ones(len(texts)), extract_features(texts)])
    return [
        Ragged(
            features.ravel(), np.arange(len(features) + 1) * features.shape[1]
        ).to_binary()
    ]


def _compute_partial_moments(batches: Batches) -> Iterator[Columns]:
    sums = {}
    for batch in batches:
        features = Ragged.from_binary(batch["row"], np.float64).values.reshape(
            len(batch), -1
        )
        labels = batch["quality"].to_numpy()
        for label in np.unique(labels).tolist():
            class_features = features[labels == label]
            sums[label] = sums.get(label, 0) + class_features.T @ class_features
    for label, products in sums.items():
        yield [int(label)] * products.size, np.arange(products.size), products.ravel()


def _fit_gaussians(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> list[Gaussian]:
    def compute_mean_and_covariance(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = sums[0, 1:] / sums[0, 0]
        return mean, sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)

    means, covariances = zip(*map(compute_mean_and_covariance, moments))
    pooled_cov = np.average(covariances, axis=0, weights=moments[:, 0, 0])
    variances = compute_mean_and_covariance(moments.sum(axis=0))[1].diagonal()
    ridge = np.diag(shrinkage * variances + _MIN_VARIANCE)
    return [
        Gaussian(
            mean,
            (1 - shrinkage) * ((1 - pooling) * class_cov + pooling * pooled_cov)
            + ridge,
        )
        for mean, class_cov in zip(means, covariances)
    ]
