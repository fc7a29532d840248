"""Detect documents that contain benchmark test items, even when passages are reordered.

Words are case-insensitive runs of letters and digits. A *seed* is an n-gram of ``min_match`` words.
Documents are joined to items on their seeds. Pairs whose shared seeds could meet the coverage or
passage length threshold become candidates, which are then verified with greedy string tiling.
"""

import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    exists,
    explode_outer,
    flatten,
    ifnull,
    inline,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from tillstar.llm.arrays import Ragged, TextBatch, concat_ranges, hash_ngrams
from tillstar.llm.inputs import read_documents, read_table
from tillstar.llm.keys import (
    join_lookup,
    join_sparse_lookup,
    build_bloom_filter,
    document_key,
    might_contain,
    split_by_bloom_filter,
    with_struct_fields,
)
from tillstar.llm.string_tiling import Tile, greedy_tiles
from tillstar.llm.tasks import Columns, map_texts, staged
from tillstar.operators.groups import with_group_aggregates
from tillstar.sources.workspace import materialize

# A seed shared by more items than this is treated as a template, e.g. a common question prefix.
_TEMPLATE_ITEM_THRESHOLD = 8


def hash_casefolded_words(texts: TextBatch) -> Ragged:
    """Case-fold each text and hash its words (runs of letters and digits)."""
    casefolded = TextBatch(pa.array(_casefold_texts(texts)))
    return casefolded.runs(casefolded.classify(_is_word_character).view(bool)).hashes


@staged
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 5,
    min_coverage: float = 0.2,
    min_passage: int = 8,
) -> DataFrame:
    """Return each contaminated document's ``key`` and ``leaks`` (``item_id``, ``coverage``).

    An item has leaked if tiles of at least ``min_match`` words cover at least ``min_coverage`` of
    its words. Regardless of item length, a single tile is enough if it has ``min_passage`` words or
    covers the item's first or last line, which may be all that remains after line deduplication.
    Items that are null or shorter than ``min_match`` words never leak. Duplicate items count once.

    Only a bounded-size Bloom filter is broadcast, so the benchmark can be arbitrarily large. Only
    seeds that pass the filter and the texts of candidate documents are shuffled.
    """
    if min(min_match, min_passage) < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match and min_passage must be positive, and min_coverage above 0 and at most 1"
        )
    thresholds = min_match, min_coverage, max(min_passage, min_match)
    distinct_items = benchmark.select("item_id", "text").distinct()
    items = materialize(
        distinct_items.withColumn("item", monotonically_increasing_id())
    )
    texts = docs.select(document_key().alias("key"), "text")
    candidates = materialize(
        _find_candidate_pairs(
            texts, _build_item_seeds(items, *thresholds), min_match, min_coverage
        )
        .join(items, "item")
        .groupBy("key")
        .agg(sort_array(collect_list(struct("item_id", "text"))).alias("items"))
    )

    def compute_batch_coverages(chunk: TextBatch, item_texts: pa.Array) -> Columns:
        pairs = zip(hash_casefolded_words(chunk), item_texts)
        return [
            [
                list(
                    _compute_coverages(words, TextBatch(doc_items.values), *thresholds)
                )
                for words, doc_items in pairs
            ]
        ]

    candidate_texts, _ = split_by_bloom_filter(
        texts, col("key"), candidates.select("key")
    )
    coverage = map_texts(
        compute_batch_coverages,
        "coverage array<double>",
        col("items.text").alias("item_texts"),
    )
    scored = materialize(
        candidate_texts.dropDuplicates(["key"])
        .join(candidates, "key")
        .select("key", "items.item_id", coverage.coverage.alias("coverage"))
    )
    leaks = F.filter(arrays_zip("item_id", "coverage"), lambda item: item.coverage > 0)
    return scored.select("key", leaks.alias("leaks")).where(F.size("leaks") > 0)


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **thresholds) -> DataFrame:
    """Add ``contaminated``, the leaked ``item_ids`` and their maximum ``coverage`` (0 if none).

    ``thresholds`` are passed to ``find_leaks``. Null and empty texts are never flagged, long texts
    are not truncated, and duplicate rows get the same flags. An empty benchmark flags nothing,
    empty input gives empty output, and existing columns with the same names are overwritten.
    """

    def add_flags(df: DataFrame, match: Column) -> DataFrame:
        flags = {
            "contaminated": match.isNotNull(),
            "coverage": zeroifnull(array_max(match.leaks.coverage)),
            "item_ids": ifnull(match.leaks.item_id, array()),
        }
        return df.withColumns(flags)

    return join_lookup(
        docs, document_key(), find_leaks(docs, benchmark, **thresholds), add_flags
    )


def filter_uncontaminated(
    docs: DataFrame, benchmark: DataFrame, **thresholds
) -> DataFrame:
    """Return the rows of ``docs`` that ``flag_contaminated`` would not flag, unchanged."""
    leaks = find_leaks(docs, benchmark, **thresholds).select("key")
    return join_sparse_lookup(
        docs, document_key(), leaks, lambda df, leak: df.where(leak.isNull())
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the benchmark items leaked in each document, using the default thresholds."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return flag_contaminated(docs, read_table(spark, tables_dir, "benchmark")).drop(
        "text"
    )


@cache
def _is_word_character(character: str) -> bool:
    return unicodedata.category(character)[0] in "LMN"


def _casefold_texts(texts: TextBatch) -> list[str]:
    raw_texts = texts.strings.cast(pa.binary()).to_pylist()
    return [text.decode(errors="replace").casefold() for text in raw_texts]


def _boundary_line_word_counts(item_text: str) -> tuple[int, int]:
    """Return the word counts of the first and last lines, ignoring lines without words."""
    line_runs = (groupby(line, _is_word_character) for line in item_text.split("\n"))
    counts = [
        count for runs in line_runs if (count := sum(is_word for is_word, _ in runs))
    ] or [0]
    return counts[0], counts[-1]


def _count_covered_words(starts: Column, min_match: int) -> Column:
    """Build an aggregate that counts the word positions covered by the seeds at ``starts``."""
    positions = collect_list(sequence(starts, starts + min_match - 1))
    return F.size(array_distinct(flatten(positions)))


def _has_consecutive_run(starts: Column, length: Column) -> Column:
    """Build an aggregate that checks whether ``starts`` contains ``length`` consecutive values."""
    window_starts = sort_array(collect_set(starts))
    window_ends = F.slice(window_starts, length, F.size(window_starts))
    spans = zip_with(window_starts, window_ends, lambda first, last: last - first + 1)
    return exists(spans, lambda span: span.eqNullSafe(length))


def _build_item_seeds(
    items: DataFrame, min_match: int, min_coverage: float, min_passage: int
) -> DataFrame:
    """Build the seed table: ``item``, ``n_words``, ``passage``, ``start``, ``seed``, ``granted``.

    ``passage`` is the minimum tile length that can count as a leak regardless of coverage.

    Template seeds are hot join keys that pair each of their items with every document containing
    them. If templates alone cannot make an item leak, they are excluded from the join, and the
    number of words they cover (``granted``) is credited to every match for that item.
    """

    def get_min_passage_length(item_text: str) -> int:
        return min(
            size
            for size in (min_passage, *_boundary_line_word_counts(item_text))
            if size >= min_match
        )

    def extract_seeds(chunk: TextBatch) -> Columns:
        words = hash_casefolded_words(chunk)
        passage_lengths = list(map(get_min_passage_length, _casefold_texts(chunk)))
        return (
            words.sizes,
            passage_lengths,
            _to_signed_lists(hash_ngrams(words, min_match)),
        )

    item_cols = "item", "n_words", "passage"
    items_with_seeds = with_struct_fields(
        items, map_texts(extract_seeds, "n_words long, passage int, seeds array<long>")
    )
    seeds = items_with_seeds.select(
        *item_cols, posexplode("seeds").alias("start", "seed")
    )
    flagged_seeds = with_group_aggregates(
        seeds, "seed", (F.count("*") > _TEMPLATE_ITEM_THRESHOLD).alias("template")
    )
    template_starts = when(col("template"), col("start"))
    template_word_count = _count_covered_words(template_starts, min_match)
    has_template_passage = _has_consecutive_run(
        template_starts, col("passage") - min_match + 1
    )
    can_leak = (
        template_word_count / col("n_words") >= min_coverage
    ) | has_template_passage
    credited_words = when(can_leak, 0).otherwise(template_word_count)
    all_seeds = collect_list(struct("start", "seed", "template"))
    return materialize(
        flagged_seeds.groupBy(*item_cols)
        .agg(credited_words.alias("granted"), all_seeds.alias("seeds"))
        .select(*item_cols, "granted", inline("seeds"))
        .where(~col("template") | (col("granted") == 0))
    )


def _find_candidate_pairs(
    texts: DataFrame, item_seeds: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Find candidate (``key``, ``item``) pairs. Seed coverage is an upper bound on tile coverage."""
    bloom_filter = texts.sparkSession.sparkContext.broadcast(
        build_bloom_filter(item_seeds.select("seed"))
    )

    def extract_candidate_seeds(chunk: TextBatch) -> Columns:
        seeds = hash_ngrams(hash_casefolded_words(chunk), min_match)
        return [
            _to_signed_lists(
                seeds.where(might_contain(bloom_filter.value, seeds.values)).as_sets()
            )
        ]

    seed = explode_outer(map_texts(extract_candidate_seeds, "seeds array<long>").seeds)
    max_covered = col("covered") + col("granted")
    return (
        texts.select("key", seed.alias("seed"))
        .join(item_seeds, "seed")
        .groupBy("key", "item", "n_words", "passage", "granted")
        .agg(_count_covered_words(col("start"), min_match).alias("covered"))
        .where(
            (max_covered / col("n_words") >= min_coverage)
            | (max_covered >= col("passage"))
        )
        .select("key", "item")
    )


def _to_signed_lists(hashes: Ragged) -> pa.Array:
    return hashes.with_values(hashes.values.view(np.int64)).to_lists()


def _compute_coverages(
    words: np.ndarray,
    items: TextBatch,
    min_match: int,
    min_coverage: float,
    min_passage: int,
) -> Iterator[float]:
    """Yield one document's coverage of each item, or 0 if the item has not leaked.

    Before tiling, the document is pruned to the words covered by the item's seeds.
    """
    seeds = hash_ngrams(Ragged(words, np.array([0, len(words)])), min_match).values
    order = np.argsort(seeds)
    seeds = seeds[order]
    patterns = hash_casefolded_words(items)
    item_seeds = hash_ngrams(patterns, min_match).as_sets()
    for item_text, pattern, pattern_seeds in zip(
        _casefold_texts(items), patterns, item_seeds
    ):
        low = np.searchsorted(seeds, pattern_seeds)
        high = np.searchsorted(seeds, pattern_seeds, "right")
        starts = order[concat_ranges(low, high - low)]
        positions = np.unique(starts[:, None] + np.arange(min_match))
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        excerpt = np.insert(words[positions].astype(object), gaps, None)
        tiles = greedy_tiles(pattern.tolist(), excerpt.tolist(), min_match)
        coverage = sum(tile.length for tile in tiles) / len(pattern)
        is_leak = coverage >= min_coverage or any(
            tile.length >= min_passage for tile in tiles
        )
        yield (
            coverage
            if is_leak or _covers_boundary_line(tiles, item_text, len(pattern))
            else 0.0
        )


def _covers_boundary_line(tiles: list[Tile], item_text: str, n_words: int) -> bool:
    """Check whether a single tile covers the entire first or last line of ``item_text``."""
    first_count, last_count = _boundary_line_word_counts(item_text)
    return any(
        (start == 0 and length >= first_count)
        or (start + length == n_words and length >= last_count)
        for start, _, length in tiles
    )
