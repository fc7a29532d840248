import pyarrow as pa
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import (
    collect_sorted_by_id,
    create_documents_df,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)
from tillstar.llm.arrays import TextBatch
from tillstar.llm.byte_bpe import multilingual_vocabulary


def write_tables(spark, tables_dir, texts: list, ids: list, items: list) -> list[str]:
    docs = create_documents_df(spark, texts, ids).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs = with_conflicting_columns(
        docs, "kept", "removed_lines", "component_id", "contaminated"
    )
    docs.write.parquet(str(tables_dir / "documents.parquet"))
    benchmark_df = create_documents_df(spark, items).withColumnRenamed(
        "doc_id", "item_id"
    )
    benchmark_df.write.parquet(str(tables_dir / "benchmark.parquet"))
    return docs.columns


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark, tmp_path):
    item_words = prose(500, 30).split()
    clean_texts = {seed: prose(seed) for seed in range(30)} | {
        30: prose(30, 200_000),
        None: prose(31),
    }
    dirty_texts = {
        100: None,
        101: "",
        102: prose(102).upper(),
        200: clean_texts[0],
        201: f"{prose(201)}\n{clean_texts[1]}",
        300: clean_texts[2].replace(" the ", " the\n"),
        400: " ".join([*item_words[15:], prose(400), *item_words[:15]]),
    }
    rows = [*clean_texts.items(), *dirty_texts.items(), (3, clean_texts[3])]
    ids, texts = map(list, zip(*rows))
    columns = write_tables(spark, tmp_path, texts, ids, [" ".join(item_words)])
    encoded = collect_sorted_by_id(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    )

    dropped_by_stage = [100, 101, 102], [200], [3, 300], [400]
    for (name, _), dropped_ids in zip(corpus_pipeline.STAGES, dropped_by_stage):
        stage_df = spark.read.parquet(str(tmp_path / "out" / name))
        for doc_id in dropped_ids:
            ids.remove(doc_id)
        assert sorted((row.doc_id for row in stage_df.collect()), key=str) == sorted(
            ids, key=str
        )
        assert stage_df.columns == columns

    expected = [(clean_texts | {201: prose(201)})[row.doc_id] for row in encoded]
    token_ids = (
        multilingual_vocabulary()
        .encode(TextBatch(pa.array(expected)))
        .to_lists()
        .to_pylist()
    )
    assert [row.token_ids for row in encoded] == token_ids and len(encoded) == len(
        clean_texts
    ) + 1
    assert [row.n_chars for row in encoded] == list(map(len, expected))
    assert preserves_conflicting_columns(encoded)


def test_detects_benchmark_item_after_line_dedup_removes_its_inner_lines(
    spark, tmp_path
):
    lines = [prose(500, 6), prose(501, 40), prose(502, 40), prose(503, 4)]
    item = "\n".join(lines)
    texts = [prose(seed) for seed in range(30)]
    texts += [f"{prose(seed)} {item} {prose(seed + 1)}" for seed in (100, 200)]
    write_tables(spark, tmp_path, texts, list(range(32)), [item])
    encoded = collect_sorted_by_id(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    )

    deduplicated_doc = collect_sorted_by_id(
        spark.read.parquet(str(tmp_path / "out" / "jaccard_join"))
    )[31]
    assert [line in deduplicated_doc.text for line in lines] == [
        True,
        False,
        False,
        True,
    ]
    assert [row.doc_id for row in encoded] == list(range(30))


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
