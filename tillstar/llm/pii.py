"""Detect and redact personally identifiable information (PII). No Python runs on the executors.

``pii_candidates`` generates candidate spans with high recall. Base spans, which are identified by
format alone, are always retained. Other candidates are retained if their score from the
gradient-boosted trees in ``pii_model`` meets the threshold.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    desc,
    encode,
    ifnull,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    zeroifnull,
)

from tillstar.llm.inputs import read_documents
from tillstar.llm.keys import join_lookup, join_sparse_lookup
from tillstar.llm.pii_candidates import (
    BASE_KINDS,
    KINDS,
    generate_candidate_spans,
    span_features,
    text_key,
)
from tillstar.llm.pii_examples import generate_synthetic_annotations
from tillstar.llm.pii_model import SpanModel, fit_span_model
from tillstar.llm.tasks import staged

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode("utf-32-be")


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a sorted ``spans`` array with ``kind``, ``start``, ``end``, ``is_base`` and ``score``.

    Offsets are in code points, and ``end`` is exclusive. Base spans score 1. A non-base span
    contained in another span is dropped. For identical ranges, the base span or the higher score
    takes precedence.

    Null and empty texts have no spans, long texts are scanned in full, and duplicate rows get the
    same spans. Empty input yields empty output, and an existing ``spans`` column is overwritten.
    """

    def add_spans(df: DataFrame, match: Column) -> DataFrame:
        spans = transform(match.spans, lambda span: span.dropFields("covered_to"))
        return df.withColumn("spans", ifnull(spans, array()))

    return join_lookup(docs, text_key(), _detect_spans_by_text(docs, model), add_spans)


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each ``detect_pii`` span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder with the kind of the first span. Null texts,
    texts without PII and other columns pass through unchanged.
    """

    def apply_redactions(df: DataFrame, match: Column) -> DataFrame:
        redacted = when(match.isNull(), col("text")).otherwise(
            _redact_spans(match.spans)
        )
        return df.withColumn("text", redacted)

    return join_sparse_lookup(
        docs, text_key(), _detect_spans_by_text(docs, model), apply_redactions
    )


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every document's base spans by kind, and list all its spans as ``kind:start:end``."""
    model = fit_span_model(generate_synthetic_annotations(spark))
    docs_with_spans = detect_pii(
        read_documents(spark, tables_dir).select("doc_id", "text"), model
    )
    base_spans = F.filter("spans", lambda span: span.is_base)

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    return docs_with_spans.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


@staged
def _detect_spans_by_text(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return ``key`` and ``spans`` for each distinct text that contains PII.

    Each span's ``covered_to`` is the maximum end offset of the preceding accepted spans.
    """
    score = when(col("is_base"), 1.0).otherwise(model.score())
    sort_order = "start", desc("end"), desc("is_base"), desc("score"), "generator"
    text_window = Window.partitionBy("key").orderBy(*sort_order)
    preceding_window = text_window.rowsBetween(Window.unboundedPreceding, -1)
    is_accepted = col("score") >= model.threshold()
    covered_to = zeroifnull(F.max(when(is_accepted, col("end"))).over(preceding_window))
    span = struct("start", "covered_to", "end", "kind", "is_base", "score")
    return (
        generate_candidate_spans(docs)
        .withColumns(span_features())
        .withColumn("score", score)
        .withColumn("covered_to", covered_to)
        .where(col("is_base") | (is_accepted & (col("end") > col("covered_to"))))
        .groupBy("key")
        .agg(sort_array(collect_list(span)).alias("spans"))
    )


def _redact_spans(spans: Column) -> Column:
    # UTF-32 is fixed-width, so slicing does not need to scan the text from the start.
    def build_redacted_text(utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(
                utf32_text, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return decode(concat(lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        def redact_segment(span: Column) -> Column:
            placeholder = concat(lit("["), upper(span.kind), lit("]"))
            preceding_text = slice_text(span.covered_to, span.start)
            return when(
                span.start >= span.covered_to, concat(preceding_text, placeholder)
            )

        trailing_text = slice_text(array_max(spans.end), length("text"))
        return concat(array_join(transform(spans, redact_segment), ""), trailing_text)

    return transform(array(encode("text", "UTF-32")), build_redacted_text)[0]


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted by kind, then start."""

    def to_sortable_entry(span: Column) -> Column:
        rank = array_position(lit(list(KINDS)), span.kind)
        formatted = concat_ws(":", span.kind, span.start, span.end)
        return struct(rank, span.start, span.end, formatted.alias("written"))

    return array_join(sort_array(transform(spans, to_sortable_entry)).written, ",")
