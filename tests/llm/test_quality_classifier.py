from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)
from tillstar.llm.arrays import TextBatch
from tillstar.llm.inputs import read_table
from tillstar.llm.quality_classifier import (
    fit_quality_model,
    quality_scores,
    score_documents,
    extract_features,
)

HIGH_QUALITY_TEXTS = [prose(seed, 40 + seed) for seed in range(40)]
LOW_QUALITY_TEXTS = [
    prose(seed).upper().replace(" ", "!! ", seed) for seed in range(40, 60)
]
LABELS = [(doc_id, int(doc_id < len(HIGH_QUALITY_TEXTS))) for doc_id in range(60)]


def create_labels_df(spark, rows: list):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_log_densities_match_numpy_reference(spark, as_if_large):
    edge_case_labels = [(0, 1), (1, None), (2, 7), (None, 0), (999, 0)]
    docs = with_conflicting_columns(
        create_documents_df(spark, HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS), "quality"
    )
    model = fit_quality_model(
        docs,
        create_labels_df(spark, LABELS + edge_case_labels),
        pooling=0.25,
        shrinkage=0.5,
    )

    features = extract_features(
        TextBatch(pa.array(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS))
    )
    high_quality_cov, low_quality_cov = (
        np.cov(subset.T, bias=True) for subset in (features[:40], features[40:])
    )
    blended_cov = (
        0.75 * high_quality_cov + 0.25 * (2 * high_quality_cov + low_quality_cov) / 3
    )
    covariance = (blended_cov + np.diag(features.var(axis=0))) / 2 + 1e-4 * np.eye(
        len(high_quality_cov)
    )
    centred = features - features[:40].mean(axis=0)
    distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
    expected = -(distances + np.linalg.slogdet(covariance)[1]) / 2
    assert model.good.log_density(features) == pytest.approx(expected, rel=1e-6)
    assert (model.scores(features) >= 0.5).tolist() == [
        bool(label) for _, label in LABELS
    ]


def test_edge_case_rows_score_between_0_and_1(spark):
    model = fit_quality_model(
        create_documents_df(spark, HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS),
        create_labels_df(spark, [(0, 1), (59, 0)]),
    )
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 300_000),
        HIGH_QUALITY_TEXTS[0],
        HIGH_QUALITY_TEXTS[0],
    ]
    docs = create_documents_df(spark, texts, [*range(len(texts) - 1), None])
    scored = collect_sorted_by_id(
        score_documents(with_conflicting_columns(docs, "score"), model)
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert (
        scored[0].score == scored[1].score
        and scored[-2].score == scored[-1].score > 0.5
    )
    assert preserves_conflicting_columns(scored)


def test_scores_fall_back_to_prior_when_a_class_is_missing(spark):
    docs = create_documents_df(spark, HIGH_QUALITY_TEXTS[:3])
    empty_df = create_documents_df(spark, [])
    single_class_model = fit_quality_model(docs, create_labels_df(spark, LABELS))
    scores = [row.score for row in score_documents(docs, single_class_model).collect()]
    assert scores == pytest.approx([0.8] * 3)
    untrained_model = fit_quality_model(empty_df, create_labels_df(spark, []))
    predictions_df = score_documents(docs, untrained_model).select("score", "predicted")
    assert set(predictions_df.collect()) == {(0.5, 1)}
    assert score_documents(empty_df, untrained_model).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    sf_dir = data_dir / "sf0.01"
    true_labels = dict(
        read_table(spark, str(sf_dir), "labels").select("doc_id", "quality").collect()
    )
    scored = collect_sorted_by_id(quality_scores(spark, str(sf_dir)))
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in scored
    )
    for quality in 0, 1:
        class_rows = [
            row
            for row in scored
            if row.held_out and true_labels.get(row.doc_id) == quality
        ]
        assert np.mean([row.predicted == quality for row in class_rows]) >= 0.9

    flipped_labels = [
        (doc_id, label ^ scored[doc_id].held_out)
        for doc_id, label in true_labels.items()
    ]
    create_labels_df(spark, flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(sf_dir / "documents.parquet")
    rescored = collect_sorted_by_id(quality_scores(spark, str(tmp_path)))
    assert [row.score for row in rescored] == pytest.approx(
        [row.score for row in scored], abs=1e-6
    )
