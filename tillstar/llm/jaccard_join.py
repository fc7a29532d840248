"""An exact self-join of documents on the Jaccard similarity of their word shingles.

``set_join`` co-locates candidates, and ``divide_skip`` finds each document's matches (links) among
them. Links are counted and merged into connected components locally, so no pairs are emitted.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    ifnull,
    isnotnull,
    zeroifnull,
)

from tillstar.llm.arrays import (
    Ragged,
    TextBatch,
    sizes_to_offsets,
    lowered_words,
    union_components,
    hash_ngrams,
)
from tillstar.llm.divide_skip import InvertedIndex
from tillstar.llm.inputs import read_documents
from tillstar.llm.keys import document_key, split_by_bloom_filter, unique_column_name
from tillstar.llm.prefix_filter import JaccardThreshold
from tillstar.llm.set_join import Member, SetJoin, PartitionConfig
from tillstar.llm.tasks import staged
from tillstar.operators.components import connected_components
from tillstar.operators.groups import skew_join, union_all, with_group_aggregates
from tillstar.sources.workspace import materialize

_EXTRA_VOTES = 4
_MATCH_SCHEMA = "set_id long, root long, links long"


def shingles(texts: TextBatch, width: int) -> Ragged:
    """Hash each text's ``width``-word shingles. Shorter non-empty texts are padded to one shingle."""
    words = lowered_words(texts)
    padding = np.maximum(width - words.sizes, 0) * (words.sizes > 0)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], padding), 0)
    return hash_ngrams(Ragged(padded, sizes_to_offsets(words.sizes + padding)), width)


@staged
def link_documents(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    count_links: bool = True,
    sizes: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Assign each row to a connected component of near-duplicate documents.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``n_links``, ``key`` and ``is_first``.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. Two documents are linked if
    their shingle sets are at least ``percent`` similar (inclusive). ``component_id`` is the minimum
    id in the component, and ``is_first`` marks the document with that id. If ``count_links`` is
    false, ``n_links`` is omitted and pairs already known to be connected are not compared.

    Null texts and texts without words have no links. Duplicate rows each get a result and link to
    each other. A null id is the minimum only if its component has no other id. Empty input gives
    empty output, and other columns are ignored.
    """
    jaccard = JaccardThreshold(percent)
    texts = docs.select(document_key().alias("key"), "text")
    set_join = SetJoin(
        texts, partial(shingles, width=width), jaccard, sizes, _EXTRA_VOTES
    )
    components = _build_components(
        set_join.sets, _search_blocks(set_join, jaccard, count_links)
    )
    first_key = ifnull("first", "key")
    linked = set_join.rows.join(components, "fingerprint", "left").select(
        "key.doc_id",
        col("size").cast("long").alias("n_shingles"),
        first_key.doc_id.alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
        "key",
        (first_key == col("key")).alias("is_first"),
    )
    return linked if count_links else linked.drop("n_links")


def deduplicate_by_component(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the first document of each component unchanged, deduplicated by id and text."""
    duplicates = materialize(
        link_documents(docs, width, percent, count_links=False)
        .groupBy("key", "is_first")
        .count()
        .where(~col("is_first") | (col("count") > 1))
    )
    candidates, unmatched = split_by_bloom_filter(
        docs, document_key(), duplicates.select("key")
    )
    key_col = unique_column_name()
    keys_to_drop = duplicates.where(~col("is_first")).select(col("key").alias(key_col))
    deduplicated = candidates.withColumn(key_col, document_key()).dropDuplicates(
        [key_col]
    )
    return unmatched.union(
        deduplicated.join(keys_to_drop, key_col, "left_anti").drop(key_col)
    )


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose three-word shingles are at least 90% similar."""
    linked = link_documents(read_documents(spark, tables_dir), width=3, percent=90)
    return linked.select("doc_id", "n_shingles", "component_id", "n_links")


def _search_blocks(
    set_join: SetJoin, jaccard: JaccardThreshold, count_links: bool
) -> DataFrame:
    """Return ``_MATCH_SCHEMA`` rows: a set, a ``root`` it connects to, and a partial link count.

    A large block consists mostly of near-duplicates of one text and needs no all-pairs search. Its
    anchor is replicated to every tile, and members whose links to each other can be inferred from
    the anchor are marked ``settled``.
    """
    search = partial(_search_within_tile, jaccard=jaccard, count_links=count_links)
    schema = f"{_MATCH_SCHEMA}, hub long, settled boolean, in_core boolean"
    local_matches = materialize(set_join.meet(set_join.at_home(), search, schema))
    if not set_join.has_split_blocks:
        return local_matches

    member_flags = local_matches.select("hub", "set_id", "settled", "in_core")
    split_members = materialize(
        set_join.members.where(col("tiles") > 1).join(member_flags, ["hub", "set_id"])
    )
    tile_assignments = set_join.visits(
        split_members, split_members.where(~col("settled"))
    )
    cross_tile_matches = set_join.meet(
        tile_assignments, partial(_search_across_tiles, jaccard=jaccard), _MATCH_SCHEMA
    )
    core = split_members.where("in_core").select("hub", "set_id", "copies")
    core_sizes = core.groupBy("hub").agg(F.sum("copies").alias("links"))
    return union_all(
        [local_matches, cross_tile_matches, skew_join(core, core_sizes, "hub")]
    )


class _TileIndex:
    """A similarity search index over a tile's local (``resident``) members."""

    def __init__(self, local_members: list[Member], jaccard: JaccardThreshold):
        self._residents = local_members
        self._jaccard = jaccard
        self.index = InvertedIndex([member.tokens for member in local_members])
        self.copies = np.array([member.copies for member in local_members])
        self._holders: dict[int, np.ndarray] = {}

    def holders(self, block_key: int) -> np.ndarray:
        """Return a mask of the local members that also belong to the given block."""
        if block_key not in self._holders:
            self._holders[block_key] = np.array(
                [block_key in member.hubs for member in self._residents]
            )
        return self._holders[block_key]

    def partners(self, member: Member) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and overlaps of local matches, excluding pairs sharing a lower block key."""
        in_earlier_block = np.zeros(len(self._residents), bool)
        for block_key in member.hubs[: member.hubs.index(member.hub)]:
            in_earlier_block |= self.holders(block_key)
        query = member.tokens[:0] if in_earlier_block.all() else member.tokens
        candidates, overlaps = self.index.search(
            query, self._jaccard.least_overlap(member.size)
        )
        required_overlaps = self._jaccard.required_overlap(
            member.size, self.index.sizes[candidates]
        )
        is_match = (overlaps >= required_overlaps) & ~in_earlier_block[candidates]
        return candidates[is_match], overlaps[is_match]


def _search_within_tile(
    members: list[Member], jaccard: JaccardThreshold, count_links: bool
) -> Iterable[tuple]:
    local_members = [member for member in members if member.resident]
    if not local_members:
        return []
    tile = _TileIndex(local_members, jaccard)
    block_key = members[0].hub
    labels = np.arange(len(local_members))
    link_counts = np.zeros(len(local_members), np.int64)
    for i, local_member in enumerate(local_members):
        matches, _ = tile.partners(local_member)
        link_counts[i] = tile.copies[matches[matches != i]].sum()
        union_components(labels, np.full(len(matches), i), matches)
    roots = _resolve_roots(local_members, labels)

    settled, in_core = np.zeros((2, len(local_members)), bool)
    anchor = next(member for member in members if member.set_id == member.anchor)
    if anchor.hubs[0] != block_key:
        settled = tile.holders(anchor.hubs[0])
    elif anchor.tiles > 1:
        matches, overlaps = tile.partners(anchor)
        if count_links:
            matches = _find_core_clique(
                matches, overlaps, local_members, anchor.size, jaccard
            )
        settled[matches] = in_core[matches] = True
        # Avoid double counting: the full core size, including this tile's part, is added later.
        link_counts[matches] -= tile.copies[matches].sum()
        roots[np.isin(labels, labels[matches])] = anchor.set_id
    set_ids = (local_member.set_id for local_member in local_members)
    return zip(
        set_ids,
        roots,
        link_counts.tolist(),
        [block_key] * len(roots),
        settled.tolist(),
        in_core.tolist(),
    )


def _find_core_clique(
    matches: np.ndarray,
    overlaps: np.ndarray,
    local_members: list[Member],
    anchor_size: int,
    jaccard: JaccardThreshold,
) -> list[int]:
    """Return the anchor's matches that are guaranteed to link to each other in this block.

    A match qualifies if it would still be similar to the anchor with its missing and extra shingles
    doubled. By the triangle inequality, two matches differ by at most the sum of their differences
    from the anchor.
    """
    core = []
    for i, overlap in zip(matches.tolist(), overlaps.tolist()):
        member = local_members[i]
        missing = anchor_size - overlap
        extra = member.size - overlap
        is_close = 100 * (anchor_size - 2 * missing) >= jaccard.percent * (
            anchor_size + 2 * extra
        )
        if is_close and member.hubs[0] == member.hub:
            core.append(i)
    return core


def _search_across_tiles(
    members: list[Member], jaccard: JaccardThreshold
) -> Iterator[tuple]:
    local_members = [member for member in members if member.resident]
    probes = [member for member in members if not member.resident]
    if not local_members or not probes:
        return
    tile = _TileIndex(local_members, jaccard)
    settled = np.array([m.settled for m in local_members])
    labels = np.arange(len(members))
    link_counts = np.zeros(len(members), np.int64)
    for i, probe in enumerate(probes, len(local_members)):
        matches, _ = tile.partners(probe)
        link_counts[i] = tile.copies[matches].sum()
        # Local members not marked ``settled`` count this link when they probe the other tile.
        link_counts[matches[settled[matches]]] += probe.copies
        union_components(labels, np.full(len(matches), i), matches)
    ordered_members = local_members + probes
    for member, root, count in zip(
        ordered_members, _resolve_roots(ordered_members, labels), link_counts.tolist()
    ):
        if root is not None:
            yield member.set_id, root, count


def _resolve_roots(members: list[Member], labels: np.ndarray) -> np.ndarray:
    """Map each component label to its root's set id, or ``None`` for members without links."""
    roots = np.array([member.set_id for member in members], object)[labels]
    roots[np.bincount(labels)[labels] == 1] = None
    return roots


def _build_components(sets: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``fingerprint``, ``n_links`` and the component's ``first`` key for each linked set."""
    linked = materialize(
        matches.groupBy("set_id").agg(
            F.sum("links").alias("links"),
            F.min("root").alias("node"),
            collect_set("root").alias("roots"),
        )
    )
    # Most components fit within one tile. Only sets with multiple roots contribute edges.
    edges = linked.select(col("node").alias("a"), explode("roots").alias("b"))
    labeled = linked.where(isnotnull("node")).join(
        connected_components(edges), "node", "left"
    )
    grouped = (
        sets.join(labeled, "set_id", "left")
        .where(isnotnull("node") | (col("copies") > 1))
        .select(
            "fingerprint",
            "key",
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
            coalesce("component", "node", "set_id").alias("group"),
        )
    )
    return with_group_aggregates(grouped, "group", F.min("key").alias("first")).drop(
        "key", "group"
    )
