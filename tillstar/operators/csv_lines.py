"""Find record boundaries in large CSV files whose lines were read in parallel.

Each task concatenates its lines into chunks of a few megabytes. It cannot know whether a chunk
starts inside a quoted field, so it summarises the chunk for both quote states, ``outside`` and
``inside``. The actual state is then resolved from one small row per chunk. The text is written once
and not shuffled; only records that span chunk boundaries are reassembled from their fragments.
"""

from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    collect_list,
    count_if,
    get,
    greatest,
    ifnull,
    inline,
    lag,
    last,
    lead,
    length,
    lit,
    nvl2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from tillstar.functions import csv_text
from tillstar.sources.workspace import WIDE_ROW_WRITE_OPTIONS, materialize

_LINE_POSITION_COLUMNS = ["source_file", "block", "line_no"]
_QUOTE_STATES = {"outside": False, "inside": True}


class SplitFiles:
    """CSV files read as lines: ``source_file``, ``block``, increasing ``line_no``, and ``text``."""

    def __init__(self, lines: DataFrame):
        summaries = {
            state: _summarize_chunk(col("text"), quoted)
            for state, quoted in _QUOTE_STATES.items()
        }
        self._pieces = materialize(
            _concat_lines(lines).withColumns(summaries), WIDE_ROW_WRITE_OPTIONS
        )
        self._settled = materialize(_resolve_quote_states(self._pieces))

    def record_counts(self) -> DataFrame:
        """Return the record count (``rows``) per ``source_file``, including the header."""
        return self._settled.groupBy("source_file").agg(F.sum("begun").alias("rows"))

    @cached_property
    def headers(self) -> DataFrame:
        """The ``header`` record of each ``source_file``."""
        leading_runs = self._runs(self._settled.where(col("first_row") <= 1))
        header_runs = leading_runs.where((col("first_row") == 0) & (size("texts") > 0))
        return materialize(
            header_runs.select("source_file", get("texts", 0).alias("header"))
        )

    def runs(self) -> DataFrame:
        """Return runs of consecutive records: ``source_file``, 0-based ``first_row``, ``texts``."""
        return self._runs(self._settled)

    def _runs(self, quote_states: DataFrame) -> DataFrame:
        chunks = self._pieces.join(quote_states, _LINE_POSITION_COLUMNS)
        text = col("text")
        quoted = col("starts_inside")
        summary = _select_resolved_summary()
        after_head = when(quoted, substr(text, length("inside.head") + 1)).otherwise(
            text
        )
        complete_count = greatest(summary.begun - summary.open.cast("int"), lit(0))
        records = F.slice(
            csv_text.extract_records(after_head), 1, complete_count
        ).alias("texts")

        def fragment(row_index: Column, content: Column) -> Column:
            return struct(row_index.alias("first_row"), content.alias("piece"))

        head = when(quoted, fragment(col("first_row") - 1, summary.head))
        tail = when(
            summary.begun > complete_count,
            fragment(col("first_row") + complete_count, summary.tail),
        )
        sorted_fragments = sort_array(collect_list(struct("block", "line_no", "piece")))
        spanning_records = (
            chunks.select(
                *_LINE_POSITION_COLUMNS, inline(array_compact(array(head, tail)))
            )
            .groupBy("source_file", "first_row")
            .agg(array(array_join(sorted_fragments["piece"], "\n")).alias("texts"))
        )
        return chunks.select("source_file", "first_row", records).union(
            spanning_records
        )


def _concat_lines(lines: DataFrame) -> DataFrame:
    """Concatenate consecutive lines within each Arrow batch, avoiding an aggregation's shuffle."""

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded_columns = map(
                pc.run_end_encode, (batch["source_file"], batch["block"])
            )
            run_ends = (column.run_ends.to_pylist() for column in encoded_columns)
            offsets = sorted({0}.union(*run_ends))
            texts = pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["text"]), "\n"
            )
            yield batch.drop_columns("text").take(offsets[:-1]).append_column(
                "text", texts
            )

    projected = lines.select(*_LINE_POSITION_COLUMNS, "text")
    return projected.mapInArrow(
        build_chunks, "source_file string, block long, line_no long, text string"
    )


def _summarize_chunk(text: Column, starts_in_quotes: bool) -> Column:
    """Summarise a chunk: the continuation of the previous record (``head``), the number of new
    records (``begun``), the last of them (``tail``), and whether it ends in quotes (``open``).
    """
    head = csv_text.extract_record_continuation(text) if starts_in_quotes else lit("")

    def build_summary(records: Column) -> Column:
        tail = try_element_at(records, lit(-1))
        has_open_quote = nvl2(
            tail,
            csv_text.ends_in_quotes(tail),
            csv_text.ends_in_quotes(head, starts_in_quotes),
        )
        fields = {
            "head": head,
            "begun": size(records),
            "tail": tail,
            "open": has_open_quote,
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    after_head = substr(text, length(head) + 1) if starts_in_quotes else text
    return transform(array(csv_text.extract_records(after_head)), build_summary)[0]


def _resolve_quote_states(chunks: DataFrame) -> DataFrame:
    """Resolve each chunk's quote state (``starts_inside``), ``first_row`` and ``begun`` count.

    A chunk preserves the quote state, toggles it, or resets it to a fixed value. The current state
    is therefore the latest reset value with all subsequent toggles applied.
    """
    file_window = Window.partitionBy("source_file").orderBy("block", "line_no")
    running_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    open_if_outside = col("outside.open")
    open_if_inside = col("inside.open")
    toggle_parity = (
        count_if(open_if_outside & ~open_if_inside).over(running_window) % 2 == 1
    )
    reset_state = when(
        open_if_outside == open_if_inside, open_if_outside != col("flipped")
    )
    last_reset = ifnull(
        last(reset_state, ignorenulls=True).over(running_window), lit(False)
    )
    is_unclosed = col("ends_inside") & lead("block").over(file_window).isNull()
    starts_in_quotes = when(
        is_unclosed, csv_text.unclosed_quote_error("source_file")
    ).otherwise(lag("ends_inside", 1, False).over(file_window))
    summaries = (
        col(state).dropFields("head", "tail").alias(state) for state in _QUOTE_STATES
    )
    return (
        chunks.select(*_LINE_POSITION_COLUMNS, *summaries)
        .withColumn("flipped", toggle_parity)
        .withColumn("ends_inside", last_reset != col("flipped"))
        .withColumn("starts_inside", starts_in_quotes)
        .withColumn("begun", _select_resolved_summary().begun)
        .withColumn("first_row", F.sum("begun").over(running_window) - col("begun"))
        .select(*_LINE_POSITION_COLUMNS, "starts_inside", "first_row", "begun")
    )


def _select_resolved_summary() -> Column:
    """Select the chunk summary that matches the resolved quote state."""
    return when(col("starts_inside"), col("inside")).otherwise(col("outside"))
