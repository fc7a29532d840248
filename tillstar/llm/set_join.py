"""Distributed blocking for an exact set-similarity join: co-locating candidate matches.

1. Tokens are ordered by global frequency, rarest first.
2. Texts with identical token sets are deduplicated into a single set.
3. ``prefix_filter`` assigns a few hubs to each set that may have a match. Only those texts are
   fetched; sets that share a hub form a *block*.
4. Large blocks are partitioned into *tiles* of bounded size.

An operator then searches within each tile, together with the block's *anchor*. Only members that
remain unresolved are replicated to other tiles. No task holds more than two tiles' worth of sets.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import attrgetter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from tillstar.functions.measures import sum_columns
from tillstar.llm.arrays import Ragged, TextBatch
from tillstar.llm.keys import split_by_bloom_filter, with_struct_fields
from tillstar.llm.prefix_filter import JaccardThreshold, find_hubs
from tillstar.llm.tasks import (
    Batches,
    Columns,
    split_batches,
    distributed_bincount,
    map_batches,
    map_texts,
)
from tillstar.operators.groups import skew_join
from tillstar.sources.workspace import materialize, materialize_with_metrics

Tokenize = Callable[[TextBatch], Ragged]
# A row of ``SetJoin.members``, with ``tokens`` in place of ``text``.
Member = SimpleNamespace

_TILE_GROUP_KEYS = ("hub", "tile", "party")
_HASH_BITS = 56


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings. They affect performance only, never results.

    Token frequencies are counted in ``rarity_cells`` hash buckets. Increase it for larger
    vocabularies: hash collisions inflate the counts of rare tokens, making prefixes less selective.
    """

    rarity_cells: int = 1 << 22
    longest_list: int = 20_000
    tile_sets: int = 192
    tile_tokens: int = 400_000


class SetJoin:
    """Candidate blocks for ``texts``, which has a sortable ``key`` column and a ``text`` column.

    ``rows``: each input row's ``key``, ``size`` and ``fingerprint`` (128-bit token set hash).
    ``sets``: one row per distinct non-empty set, with ``set_id``, ``copies`` and minimum ``key``.
    ``members``: one row per set and ``hub``, with its ``tile`` and the block's ``tiles`` and
    ``anchor``. The anchor is the member most likely to be the original: the one with the lowest
    key in the largest group of members that share the same lowest hub.

    Construct it inside a ``working_space``, since all three DataFrames are materialized.
    """

    def __init__(
        self,
        texts: DataFrame,
        tokenize: Tokenize,
        jaccard: JaccardThreshold,
        sizes: PartitionConfig,
        extra_votes: int = 0,
    ):
        self._sizes = sizes
        self._sets_of = _build_rarest_first_tokenizer(
            texts, tokenize, sizes.rarity_cells
        )
        self.rows = materialize(
            _compute_set_signatures(texts, self._sets_of, jaccard, 2 * extra_votes)
        )
        self.sets = materialize(_deduplicate_sets(self.rows))
        hubs = materialize(
            find_hubs(self.sets, jaccard, extra_votes, sizes.longest_list)
        )
        self.members, metrics = materialize_with_metrics(
            self._tiled(texts, hubs), most_tiles=zeroifnull(F.max("tiles"))
        )
        self.has_split_blocks = metrics["most_tiles"] > 1

    def at_home(self) -> DataFrame:
        """Build the within-tile input for ``meet``.

        Each member is ``resident`` in its own tile, and the anchor is replicated to every tile.
        """
        anchor_tiles = when(col("set_id") == col("anchor"), _index_sequence("tiles"))
        return (
            self.members.withColumnRenamed("tile", "home")
            .withColumn("tile", explode(anchor_tiles.otherwise(array("home"))))
            .withColumns({"party": lit(0), "resident": col("tile") == col("home")})
            .drop("home")
        )

    def visits(self, build_df: DataFrame, probe_df: DataFrame) -> DataFrame:
        """Build the cross-tile input for ``meet``.

        Probe rows are salted into groups (``party``) and replicated to their block's other tiles.
        Build rows stay ``resident`` in their own tile and are replicated once per salt value.
        """
        probe_sizes = probe_df.groupBy("hub").agg(*_size_aggregates())
        salt_counts = probe_sizes.select("hub", self._parts().alias("parties"))
        build_rows = skew_join(build_df, salt_counts, "hub")
        build_rows = build_rows.withColumn("party", explode(_index_sequence("parties")))
        probe_rows = (
            skew_join(probe_df, salt_counts, "hub")
            .withColumns({"party": _hash_partition_id("parties"), "home": col("tile")})
            .withColumn("tile", explode(_index_sequence("tiles")))
            .where(col("tile") != col("home"))
            .drop("home")
        )
        return build_rows.withColumn("resident", lit(True)).unionByName(
            probe_rows.withColumn("resident", lit(False))
        )

    def meet(
        self,
        df: DataFrame,
        search: Callable[[list[Member]], Iterable[tuple]],
        schema: str,
    ) -> DataFrame:
        """Apply ``search`` to each ``(hub, tile, party)`` group, with rows sorted by ``key``."""
        to_token_sets = self._sets_of

        def iter_members(batches: Batches) -> Iterator[Member]:
            for chunk in split_batches(batches, "text"):
                rows = chunk.drop_columns("text").to_pylist()
                for row, tokens in zip(rows, to_token_sets(TextBatch(chunk["text"]))):
                    yield Member(**row, tokens=tokens)

        def search_partition(batches: Batches) -> Iterator[Columns]:
            groups = groupby(iter_members(batches), attrgetter(*_TILE_GROUP_KEYS))
            results = (row for _, group in groups for row in search(list(group)))
            while result_batch := list(islice(results, 10_000)):
                yield list(zip(*result_batch))

        sorted_df = df.repartition(*_TILE_GROUP_KEYS).sortWithinPartitions(
            *_TILE_GROUP_KEYS, "key"
        )
        return map_batches(sorted_df.drop("key"), search_partition, schema)

    def _tiled(self, texts: DataFrame, hubs: DataFrame) -> DataFrame:
        sets = self.sets.select("set_id", "key", "size", "copies")
        candidate_sets, _ = split_by_bloom_filter(
            sets, col("set_id"), hubs.select("set_id")
        )
        members = materialize(
            candidate_sets.join(hubs, "set_id").withColumn("hub", explode("hubs"))
        )
        first_hub_stats = members.groupBy("hub", col("hubs")[0]).agg(
            *_size_aggregates(), min_by("set_id", "key").alias("earliest")
        )
        blocks = (
            first_hub_stats.groupBy("hub")
            .agg(
                *sum_columns("sets", "tokens"),
                F.max(struct("sets", "earliest")).alias("largest"),
            )
            .where(col("sets") > 1)
            .select(
                "hub",
                self._parts().alias("tiles"),
                col("largest.earliest").alias("anchor"),
            )
        )
        candidate_texts, _ = split_by_bloom_filter(
            texts, col("key"), members.select("key")
        )
        tiled_members = skew_join(members, blocks, "hub").withColumn(
            "tile", _hash_partition_id("tiles")
        )
        return tiled_members.join(candidate_texts.dropDuplicates(["key"]), "key")

    def _parts(self) -> Column:
        """Return the number of tile-sized partitions needed, given ``_size_aggregates`` columns."""
        by_sets = ceil(col("sets") / self._sizes.tile_sets)
        by_tokens = ceil(col("tokens") / self._sizes.tile_tokens)
        return least(greatest(by_sets, by_tokens), "sets")


def _size_aggregates() -> list[Column]:
    return [count("*").alias("sets"), F.sum("size").alias("tokens")]


def _index_sequence(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _hash_partition_id(count_col: str) -> Column:
    return pmod(xxhash64("set_id"), count_col)


def _build_rarest_first_tokenizer(
    texts: DataFrame, tokenize: Tokenize, num_bins: int
) -> Tokenize:
    """Count token frequencies and return a tokenizer that produces sets of token ids.

    The top byte of each id increases with the token's frequency, so rare tokens sort first.
    """

    def iter_token_bins(batches: Batches) -> Iterator[np.ndarray]:
        return (
            tokenize(TextBatch(chunk["text"])).values % num_bins
            for chunk in split_batches(batches, "text")
        )

    counts = distributed_bincount(texts.select("text"), iter_token_bins, num_bins)
    frequency_levels = np.minimum(8 * np.log2(1 + counts - counts.min()), 255).astype(
        np.uint8
    )
    levels_bc = texts.sparkSession.sparkContext.broadcast(frequency_levels)

    def to_token_sets(chunk: TextBatch) -> Ragged:
        tokens = tokenize(chunk)
        token_levels = levels_bc.value[(tokens.values % num_bins).view(np.intp)].astype(
            np.uint64
        )
        hashes = tokens.values & (1 << _HASH_BITS) - 1
        return tokens.with_values(token_levels << _HASH_BITS | hashes).as_sets()

    return to_token_sets


def _compute_set_signatures(
    texts: DataFrame,
    to_token_sets: Tokenize,
    jaccard: JaccardThreshold,
    extra_tokens: int,
) -> DataFrame:
    def compute_signatures(chunk: TextBatch) -> Columns:
        sets = to_token_sets(chunk)
        prefix_sizes = np.minimum(
            jaccard.prefix_size(sets.sizes) + extra_tokens, sets.sizes
        )
        fingerprints = list(map(xxh3_128_digest, sets))
        return (
            fingerprints,
            sets.sizes,
            _build_bitmaps(sets),
            sets.heads(prefix_sizes).to_binary(),
        )

    schema = "fingerprint binary, size int, bitmap binary, prefix binary"
    return with_struct_fields(texts, map_texts(compute_signatures, schema)).drop("text")


def _build_bitmaps(sets: Ragged) -> pa.Array:
    """Build a 128-bit bitmap per set, in which each token flips one bit.

    The Hamming distance of two bitmaps is a lower bound on the number of differing tokens.
    """
    words = np.zeros(2 * len(sets), np.uint64)
    word_indices = (sets.values >> 6 & 1).view(np.intp)
    bit_masks = np.uint64(1) << (sets.values & 63)
    non_empty = np.flatnonzero(sets.sizes)
    for word_index in 0, 1:
        word_masks = bit_masks * (word_indices == word_index)
        words[2 * non_empty + word_index] = np.bitwise_xor.reduceat(
            word_masks, sets.bounds[non_empty]
        )
    return Ragged(words, 2 * np.arange(len(sets) + 1)).to_binary()


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    signature_aggs = (
        any_value(name).alias(name) for name in ("size", "bitmap", "prefix")
    )
    return (
        signatures.where(col("size") > 0)
        .groupBy("fingerprint")
        .agg(F.min("key").alias("key"), count("*").alias("copies"), *signature_aggs)
        .withColumn("set_id", monotonically_increasing_id())
    )
