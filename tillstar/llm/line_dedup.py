"""Remove exact and near-duplicate lines across a corpus.

Each line is tokenized into its distinct words, with ASCII letters lowercased. A line is removed if
its Jaccard similarity to any earlier line, retained or not, meets the threshold. Lines are ordered
by ``doc_id`` and position. The similarity join is exact: candidate filtering has no false
negatives, and every match is verified.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    collect_set,
    get,
    ifnull,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillstar.llm.arrays import lowered_words
from tillstar.llm.inputs import read_documents
from tillstar.llm.keys import (
    join_sparse_lookup,
    document_key,
    split_by_bloom_filter,
    unique_column_name,
)
from tillstar.llm.prefix_filter import JaccardThreshold
from tillstar.llm.set_join import Member, SetJoin, PartitionConfig
from tillstar.llm.tasks import staged
from tillstar.sources.workspace import materialize


@staged
def find_repeated_lines(
    docs: DataFrame, percent: int = 80, sizes: PartitionConfig = PartitionConfig()
) -> DataFrame:
    """Return each affected document's ``key`` and zero-based duplicate line numbers (``lines``)."""
    jaccard = JaccardThreshold(percent)
    set_join = SetJoin(_lines(docs), lowered_words, jaccard, sizes)

    match_within_tiles = partial(
        _find_later_duplicates, jaccard=jaccard, visiting=False
    )
    matched = materialize(
        set_join.meet(set_join.at_home(), match_within_tiles, "set_id long")
    )
    if set_join.has_split_blocks:
        # Probe other tiles with unmatched lines only: one match is enough, and near-duplicates
        # of the anchor have already matched it.
        split_members = set_join.members.where(col("tiles") > 1)
        unmatched = materialize(split_members.join(matched, "set_id", "left_anti"))
        match_across_tiles = partial(
            _find_later_duplicates, jaccard=jaccard, visiting=True
        )
        matched = matched.union(
            set_join.meet(
                set_join.visits(split_members, unmatched),
                match_across_tiles,
                "set_id long",
            )
        )
    near_duplicates = set_join.members.join(matched, "set_id", "left_semi")

    duplicate_sets = set_join.sets.where(col("copies") > 1).select(
        "fingerprint", col("key").alias("first")
    )
    candidates, _ = split_by_bloom_filter(
        set_join.rows, col("fingerprint"), duplicate_sets.select("fingerprint")
    )
    exact_duplicates = candidates.join(duplicate_sets, "fingerprint").where(
        col("key") != col("first")
    )
    return (
        near_duplicates.select("key.*")
        .union(exact_duplicates.select("key.*"))
        .groupBy(col("document").alias("key"))
        .agg(sort_array(collect_set("line")).alias("lines"))
    )


def remove_repeated_lines(
    docs: DataFrame,
    percent: int = 80,
    sizes: PartitionConfig = PartitionConfig(),
    report: str = "removed_lines",
) -> DataFrame:
    """Remove duplicate lines from ``text`` and list their line numbers in the ``report`` column.

    Lines without words are retained and never match; null text stays null. Null IDs sort last, and
    different texts with the same ID are ordered by hash. Rows with the same ID and text count as
    one document and get the same result. Empty input yields empty output, and other columns pass
    through unchanged.
    """

    def apply_removals(df: DataFrame, match: Column) -> DataFrame:
        deduplicated_text = when(match.isNull(), col("text")).otherwise(
            _remove_lines(match.lines)
        )
        return df.withColumns(
            {"text": deduplicated_text, report: ifnull(match.lines, array())}
        )

    return join_sparse_lookup(
        docs, document_key(), find_repeated_lines(docs, percent, sizes), apply_removals
    )


def filter_unique_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Apply ``remove_repeated_lines``, then drop its report column and documents it made blank."""
    report = unique_column_name()
    cleaned = remove_repeated_lines(docs, percent, report=report)
    return cleaned.where((size(report) == 0) | col("text").rlike(r"\S")).drop(report)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's deduplicated text with the count and indices of removed lines."""
    cleaned = remove_repeated_lines(
        read_documents(spark, tables_dir).select("doc_id", "text")
    )
    n_removed = size("removed_lines").alias("n_removed")
    return cleaned.select("doc_id", n_removed, "removed_lines", "text")


class _PrefixIndex:
    """Inverted index of lines by their rarest tokens, used for prefix filtering."""

    def __init__(self, jaccard: JaccardThreshold):
        self._jaccard = jaccard
        self._lines: list[set[int]] = []
        self._postings: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def add(self, tokens: list[int]) -> None:
        for position, token in enumerate(self._prefix(tokens)):
            self._postings[token].append((len(self._lines), position))
        self._lines.append(set(tokens))

    def has_match(self, tokens: list[int]) -> bool:
        seen = set()
        for position, token in enumerate(self._prefix(tokens)):
            for line_id, candidate_position in self._postings.get(token, ()):
                if line_id in seen:
                    continue
                seen.add(line_id)
                candidate = self._lines[line_id]
                min_overlap = self._jaccard.required_overlap(
                    len(tokens), len(candidate)
                )
                # This is the first shared token, so the remaining token counts serve as both
                # the length filter and the positional filter.
                can_match = (
                    min(len(tokens) - position, len(candidate) - candidate_position)
                    >= min_overlap
                )
                if can_match and len(candidate.intersection(tokens)) >= min_overlap:
                    return True
        return False

    def _prefix(self, tokens: list[int]) -> list[int]:
        return tokens[: self._jaccard.prefix_size(len(tokens))]


def _find_later_duplicates(
    members: list[Member], jaccard: JaccardThreshold, visiting: bool
) -> Iterator[tuple[int]]:
    """Yield the set ID of each member that matches an earlier member.

    In the cross-tile pass (``visiting``), only resident members are indexed and only non-resident
    members probe the index.
    """
    index = _PrefixIndex(jaccard)
    for member in members:
        tokens = member.tokens.tolist()
        if not (visiting and member.resident) and index.has_match(tokens):
            yield (member.set_id,)
        if member.resident or not visiting:
            index.add(tokens)


def _lines(docs: DataFrame) -> DataFrame:
    split_docs = docs.select(
        document_key().alias("document"), split("text", "\n").alias("lines")
    )
    lines = split_docs.select(
        "document", posexplode_outer("lines").alias("line", "text")
    )
    return lines.select(struct("document", "line").alias("key"), "text")


def _remove_lines(line_numbers: Column) -> Column:
    def join_retained_lines(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(
            transform(retained_indices, lambda index: get(lines, index)), "\n"
        )

    # Bind the split to a lambda argument so it is evaluated once rather than once per line.
    return transform(array(split("text", "\n")), join_retained_lines)[0]
