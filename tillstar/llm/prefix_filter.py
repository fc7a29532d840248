"""Prefix filtering to find set-similarity join candidates without emitting pairs.

Under a global token order, two similar sets must share a token in their prefixes (Xiao et al.,
2008), so only prefix tokens are shuffled, each as a compact posting. Postings for the same token
are compared using the length, positional and bitmap filters (Sandes et al., 2020), none of which
produces false negatives. Passing pairs form connected components, whose members vote for the
lowest set id as their *hub*. Every similar pair is guaranteed to share a hub.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillstar.llm.arrays import (
    Ragged,
    concat_ranges,
    union_components,
    mix64,
    run_start_mask,
)
from tillstar.llm.tasks import (
    Batches,
    Columns,
    split_batches,
    distributed_bincount,
    map_batches,
)
from tillstar.operators.groups import skew_join, with_group_aggregates
from tillstar.sources.workspace import materialize

_POSTING_DTYPE = np.dtype(
    {
        "names": ["token", "set_id", "low_bits", "high_bits", "size", "reach"],
        "formats": ["u8", "i8", "u8", "u8", "i4", "i4"],
    }
)
_POSTINGS_PER_BUCKET = 100_000
_PAIR_BATCH_SIZE = 1 << 17
_POSTING_LIST_BINS = 1 << 20
_VOTE_SCHEMA = "set_id long, size int, hub long"


@dataclass(frozen=True)
class JaccardThreshold:
    """Minimum Jaccard similarity in percent. Bounds use integer arithmetic, so ties are exact."""

    percent: int

    def __post_init__(self):
        if self.percent not in range(1, 101):
            raise ValueError("the similarity must be a whole percentage from 1 to 100")

    def least_overlap(self, size):
        """Return the minimum number of tokens a set must share with any similar set."""
        return -(-self.percent * size // 100)

    def required_overlap(self, size, other_size):
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def prefix_size(self, size):
        return size - self.least_overlap(size) + 1

    def largest_partner(self, size, overlap):
        """Return the maximum size of a similar set that shares at most ``overlap`` tokens."""
        return np.minimum(overlap, size) * (100 + self.percent) // self.percent - size


def find_hubs(
    sets: DataFrame, jaccard: JaccardThreshold, extra_votes: int, max_postings: int
) -> DataFrame:
    """Return ``set_id`` and its ``hubs``, sorted ascending, for each set that may have a match.

    Prefixes must be extended by ``2 * extra_votes`` tokens. Similar sets then share that many more
    prefix tokens, so each can drop its ``extra_votes`` weakest votes, which are mostly noise.

    A token with more than ``max_postings`` postings is split across several tasks.
    """
    spark = sets.sparkSession
    posting_counts = distributed_bincount(
        sets.select("prefix"), _iter_prefix_bins, _POSTING_LIST_BINS
    )
    is_long = posting_counts > max_postings + 2 * np.median(posting_counts)
    long_list_mask = spark.sparkContext.broadcast(is_long)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        8 * num_partitions, int(posting_counts.sum()) // _POSTINGS_PER_BUCKET
    )

    signatures = sets.select("set_id", "size", "bitmap", "prefix")
    votes = _short_list_votes(
        signatures, jaccard, 2 * extra_votes, long_list_mask, num_buckets
    )
    if is_long.any():
        postings = _long_list_postings(signatures, 2 * extra_votes, long_list_mask)
        votes = votes.union(_long_list_votes(postings, jaccard, max_postings))

    weakest_first = Window.partitionBy("set_id").orderBy("count", desc("hub"))
    min_overlap = ceil(col("size").cast("long") * jaccard.percent / 100)
    max_dropped_votes = least(lit(extra_votes), floor((min_overlap - 1) / 2))
    return (
        votes.repartition("set_id")
        .groupBy("set_id", "size", "hub")
        .count()
        .withColumn("so_far", F.sum("count").over(weakest_first))
        .where(col("so_far") > max_dropped_votes)
        .groupBy("set_id")
        .agg(sort_array(collect_list("hub")).alias("hubs"))
    )


def _cells(tokens: np.ndarray) -> np.ndarray:
    return tokens % _POSTING_LIST_BINS


def _iter_prefix_bins(batches: Batches) -> Iterator[np.ndarray]:
    return (
        _cells(Ragged.from_binary(batch["prefix"], np.uint64).values)
        for batch in batches
    )


def _postings(batches: Batches, extra_tokens: int) -> Iterator[np.ndarray]:
    """Yield arrays with one posting per prefix token.

    ``reach`` is an upper bound on the overlap if at most ``extra_tokens`` shared tokens precede
    the posting's token.
    """
    for chunk in split_batches(batches, "prefix"):
        prefixes = Ragged.from_binary(chunk["prefix"], np.uint64)
        set_records = np.zeros(len(chunk), _POSTING_DTYPE)
        set_records["set_id"], set_records["size"] = chunk["set_id"], chunk["size"]
        bitmaps = Ragged.from_binary(chunk["bitmap"], np.uint64).values
        set_records["low_bits"], set_records["high_bits"] = bitmaps[::2], bitmaps[1::2]
        set_records["reach"] = set_records["size"] + extra_tokens + prefixes.bounds[:-1]
        postings = np.repeat(set_records, prefixes.sizes)
        postings["token"] = prefixes.values
        postings["reach"] -= np.arange(len(postings))
        yield postings


def _short_list_votes(
    sets: DataFrame,
    jaccard: JaccardThreshold,
    extra_tokens: int,
    long_list_mask: Broadcast,
    num_buckets: int,
) -> DataFrame:
    def pack_buckets(batches: Batches) -> Iterator[Columns]:
        for postings in _postings(batches, extra_tokens):
            short_indices = np.flatnonzero(
                ~long_list_mask.value[_cells(postings["token"])]
            )
            bucket_ids = (mix64(postings["token"][short_indices]) % num_buckets).astype(
                np.int64
            )
            order = np.argsort(bucket_ids)
            starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
            packed = Ragged(
                postings.take(short_indices[order]), np.append(starts, len(order))
            )
            yield bucket_ids[order[starts]], packed.to_binary()

    def compute_votes(bucket: pa.Table) -> pa.Table:
        postings = Ragged.from_binary(
            bucket["postings"].combine_chunks(), _POSTING_DTYPE
        ).values
        return _screen_postings(postings, jaccard)

    packed = map_batches(sets, pack_buckets, "bucket long, postings binary")
    return packed.groupBy("bucket").applyInArrow(compute_votes, _VOTE_SCHEMA)


def _long_list_postings(
    sets: DataFrame, extra_tokens: int, long_list_mask: Broadcast
) -> DataFrame:
    def explode_postings(batches: Batches) -> Iterator[Columns]:
        for postings in _postings(batches, extra_tokens):
            long_postings = postings[long_list_mask.value[_cells(postings["token"])]]
            yield [
                long_postings[name].astype(np.int64) for name in _POSTING_DTYPE.names
            ]

    return map_batches(
        sets,
        explode_postings,
        ", ".join(f"{name} long" for name in _POSTING_DTYPE.names),
    )


def _long_list_votes(
    postings: DataFrame, jaccard: JaccardThreshold, max_postings: int
) -> DataFrame:
    """Compute hub votes for long posting lists, using salting to handle skew.

    Postings close to the set with the lowest id in their list vote for it directly. The rest are
    salted into partitions, each of which is compared with every other partition. A large group of
    near-duplicates leaves very few of these, so its cost is linear in the list length.
    """

    def compute_votes(group: pa.Table) -> pa.Table:
        columns = [group[name].to_numpy() for name in _POSTING_DTYPE.names]
        return _screen_postings(
            np.asarray(np.rec.fromarrays(columns, _POSTING_DTYPE)), jaccard
        )

    min_posting = F.min(struct("set_id", "size", "low_bits", "high_bits")).alias(
        "lowest"
    )
    bitmap_diffs = (
        col(half).bitwiseXOR(col("lowest")[half]) for half in ("low_bits", "high_bits")
    )
    size = col("size")
    hub_size = col("lowest.size")
    min_distance = greatest(sum(map(bit_count, bitmap_diffs)), F.abs(size - hub_size))
    within_threshold = min_distance * (100 + jaccard.percent) <= (size + hub_size) * (
        100 - jaccard.percent
    )
    flagged = materialize(
        with_group_aggregates(postings, "token", min_posting).select(
            *postings.columns,
            col("lowest.set_id").alias("hub"),
            within_threshold.alias("close"),
        )
    )

    is_close = col("close")
    part_counts = flagged.groupBy("token").agg(
        ceil(2 * count_if(~is_close) / max_postings).alias("far_parts"),
        ceil(2 * count_if(is_close) / max_postings).alias("close_parts"),
    )
    far_parts = col("far_parts")
    close_parts = col("close_parts")
    salt = xxhash64("set_id")
    part_id = when(is_close, far_parts + pmod(salt, close_parts)).otherwise(
        pmod(salt, far_parts)
    )
    other_part_ids = sequence(
        lit(0), when(is_close, far_parts).otherwise(far_parts + close_parts) - 1
    )
    pair_key = xxhash64("token", least(part_id, "other"), greatest(part_id, "other"))
    voter_id = when(is_close, bitwise_not("hub")).otherwise(col("set_id"))
    pairwise_votes = (
        skew_join(flagged, part_counts.where(far_parts > 0), "token")
        .withColumn("other", explode(other_part_ids))
        .withColumns({"token": pair_key, "set_id": voter_id})
        .select(postings.columns)
        .groupBy("token")
        .applyInArrow(compute_votes, _VOTE_SCHEMA)
    )
    return pairwise_votes.union(
        flagged.where(is_close).select("set_id", col("size").cast("int"), "hub")
    )


def _screen_postings(postings: np.ndarray, jaccard: JaccardThreshold) -> pa.Table:
    """Apply the candidate filters to each token's postings and return the hub votes.

    A posting with a negative id has already voted for hub ``~id``. It only propagates that hub to
    its connected component.
    """
    token_order = np.argsort(postings["token"])
    is_list_start = run_start_mask(postings["token"][token_order])
    is_shared = ~(is_list_start & np.append(is_list_start[1:], True))
    keys = (
        np.cumsum(is_list_start)[is_shared] << 32
        | postings["size"][token_order[is_shared]]
    )
    size_order = np.argsort(keys)
    keys = keys[size_order]
    postings = postings.take(token_order[is_shared][size_order])

    sizes = postings["size"].astype(np.int64)
    low_bits = postings["low_bits"].copy()
    high_bits = postings["high_bits"].copy()
    # The length and positional filters together bound the size of a matching set.
    max_match_sizes = np.maximum(jaccard.largest_partner(sizes, postings["reach"]), 0)
    ends = np.searchsorted(keys, keys - sizes + max_match_sizes, "right")
    indices = np.arange(len(keys))
    labels = np.arange(len(keys))

    def union_candidates(smaller: np.ndarray, larger: np.ndarray) -> None:
        needs_check = (sizes[smaller] <= max_match_sizes[larger]) & (
            labels[smaller] != labels[larger]
        )
        smaller = smaller[needs_check]
        larger = larger[needs_check]
        hamming_distance = np.bitwise_count(low_bits[smaller] ^ low_bits[larger])
        hamming_distance += np.bitwise_count(high_bits[smaller] ^ high_bits[larger])
        max_overlap = (sizes[smaller] + sizes[larger] - hamming_distance) // 2
        is_candidate = max_overlap >= jaccard.required_overlap(
            sizes[smaller], sizes[larger]
        )
        union_components(labels, smaller[is_candidate], larger[is_candidate])

    # Union adjacent postings first, so near-duplicates form one run whose pairs can be skipped.
    neighbours = indices[ends > indices + 1]
    union_candidates(neighbours, neighbours + 1)
    run_ids = np.cumsum(run_start_mask(labels))
    starts = np.maximum(np.searchsorted(run_ids, run_ids, "right"), indices + 2)
    counts = np.maximum(ends - starts, 0)
    batch_starts = np.flatnonzero(run_start_mask(np.cumsum(counts) // _PAIR_BATCH_SIZE))
    for start, stop in pairwise([*batch_starts, len(counts)]):
        batch = slice(start, stop)
        union_candidates(
            np.repeat(indices[batch], counts[batch]),
            concat_ranges(starts[batch], counts[batch]),
        )

    hubs = postings["set_id"].copy()
    np.minimum.at(hubs, labels, postings["set_id"])
    is_voter = (np.bincount(labels)[labels] > 1) & (postings["set_id"] >= 0)
    voters = postings[is_voter]
    voted_hubs = np.maximum(hubs, ~hubs)[labels[is_voter]]
    return pa.table(
        {"set_id": voters["set_id"], "size": voters["size"], "hub": voted_hubs}
    )
