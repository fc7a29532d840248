"""Helpers for building small test corpora. All texts are synthetic."""

import random
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

COMMON_WORDS = "the of and to in is it that was for".split()
RARE_WORDS = [
    "".join(parts)
    for parts in product("ba ko mi ru se ta lé no vi du".split(), repeat=4)
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "\n\n",
    "x",
    "a\0b\x1cc\u00a0d",
    "😀 日本語 e\u0301 İß",
    "\ufeffa\r\nb",
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "key",
    "size",
    "count",
    "hub",
    "seed",
    "lines",
    "fingerprint",
    "value",
    "row",
    "a.b",
]


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(COMMON_WORDS if rng.random() < 0.4 else RARE_WORDS)
        for _ in range(words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Apply up to ``num_edits`` random word substitutions, deletions or insertions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = rng.sample(RARE_WORDS, rng.randrange(2))
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None, langs=None
) -> DataFrame:
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.array(langs or ["en"] * len(texts), pa.string()),
        }
    )
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def preserves_conflicting_columns(rows: list) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def collect_sorted_by_id(df: DataFrame, id_column: str = "doc_id") -> list:
    return sorted(
        df.collect(), key=lambda row: (row[id_column] is None, row[id_column] or 0)
    )
