"""Streaming jobs that incrementally build inverted indexes from text lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.operators.lines import LINE_KEY
from wordloom.operators.postings import (
    compute_term_frequencies,
    with_document_frequency,
)
from wordloom.operators.sections import (
    STANDARD_HEADERS,
    HeaderFormat,
    find_truncated_headers,
)
from wordloom.plans.carry import forward_fill
from wordloom.plans.joins import LookupTable
from wordloom.plans.lineage import materialize, collect_aggregates
from wordloom.sources.index_store import LINE_POSTINGS_SCHEMA
from wordloom.sources.load_store import LoadStore, Table, sum_by_key
from wordloom.streaming.arrivals import deduplicate_stream
from wordloom.streaming.job import StreamJob

LINES_SCHEMA = "file_id bigint, byte_offset bigint, line string"
# Number of unaffected offset ranges, longest first, to exclude from the scan of stored text.
SKIPPED_STRETCHES = 50
END_OF_FILE = 2**63 - 1


class LineIndex(StreamJob):
    """Inverted index that treats each line as a document. Redelivered lines are deduplicated."""

    source = "text_lines"

    def __init__(self, spark: SparkSession, path: str):
        postings_table = Table(LINE_POSTINGS_SCHEMA, sort_by=["term", *LINE_KEY])
        super().__init__(path, LoadStore(spark, path, {"postings": postings_table}))

    def result(self) -> DataFrame:
        """Return the current postings as (term, file_id, byte_offset, tf, df)."""
        return with_document_frequency(self.store.read("postings"))

    def lookup(self, terms: Sequence[str]) -> DataFrame:
        """Return postings and document frequency for a few terms, using predicate pushdown."""
        return with_document_frequency(
            self.store.read("postings").filter(F.col("term").isin(*terms))
        )

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(stream_df.select(*LINE_KEY, "line"), LINE_KEY)

    def _changes(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        return {"postings": compute_term_frequencies(batch_df, LINE_KEY, "line")}


class NamedIndex(StreamJob):
    """Inverted index of named documents whose lines and headers may arrive out of order.

    Lines are indexed immediately, under the document name given by the headers seen so far.
    They are also stored so that a late header can reassign them: postings with negative tf
    retract them from the old document, and positive postings add them to the new one.
    """

    source = "section_lines"

    def __init__(
        self, spark: SparkSession, path: str, headers: HeaderFormat = STANDARD_HEADERS
    ):
        key_cols = ["term", "doc_name"]
        tables = {
            "postings": Table(
                "term string, doc_name string, tf bigint",
                sum_by_key(key_cols, "tf"),
                key_cols,
            ),
            "text": Table(LINES_SCHEMA, sort_by=LINE_KEY),
            "headers": Table(LINES_SCHEMA, sort_by=LINE_KEY),
            "quarantine": Table(LINES_SCHEMA),
        }
        super().__init__(path, LoadStore(spark, path, tables))
        self._headers = headers

    def result(self) -> DataFrame:
        """Return the current postings as (term, doc_name, tf)."""
        return self.store.read("postings")

    def quarantine(self) -> DataFrame:
        """Return truncated headers: lines that start like a header but are too short to be valid."""
        return self.store.read("quarantine")

    def _changes(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        new_lines_df = batch_df.select(*LINE_KEY, "line")
        return {
            "postings": self._posting_changes(new_lines_df),
            "text": new_lines_df.filter(~self._headers.is_marked()),
            "headers": new_lines_df.filter(self._headers.name().isNotNull()),
            "quarantine": find_truncated_headers(new_lines_df, self._headers),
        }

    def _posting_changes(self, new_lines_df: DataFrame) -> DataFrame:
        is_new = F.col("is_new")
        default_name = F.lit(self._headers.default_name)
        lines_df = (
            new_lines_df.withColumn("is_new", F.lit(True))
            .unionByName(
                self._context_of(new_lines_df).withColumn("is_new", F.lit(False))
            )
            .withColumn("header", self._headers.name())
            .withColumn("old_header", F.when(~is_new, F.col("header")))
        )
        filled_df = forward_fill(
            lines_df, *LINE_KEY, {"now": "header", "before": "old_header"}
        )
        new_name = F.coalesce("now", default_name)
        old_name = F.coalesce("before", default_name)
        addition = F.struct(new_name.alias("doc_name"), F.lit(1).alias("sign"))
        retraction = F.struct(old_name.alias("doc_name"), F.lit(-1).alias("sign"))
        deltas = F.when(is_new, F.array(addition)).when(
            new_name != old_name, F.array(addition, retraction)
        )
        deltas_df = filled_df.filter(~self._headers.is_marked()).select(
            "line", F.inline(deltas)
        )
        return (
            compute_term_frequencies(deltas_df, ["doc_name", "sign"], "line")
            .groupBy("term", "doc_name")
            .agg(F.sum(F.col("sign") * F.col("tf")).alias("tf"))
        )

    def _context_of(self, new_lines_df: DataFrame) -> DataFrame:
        """Return the stored headers of the batch's files and the stored text it may reassign."""
        file_lookup = LookupTable(
            new_lines_df.select("file_id").distinct(), ["file_id"]
        )
        # Stored lines are sorted by key, so key predicates let the scans skip most row groups.
        bounds = collect_aggregates(
            file_lookup.table, least=F.min("file_id"), greatest=F.max("file_id")
        )
        in_bounds = F.col("file_id").between(
            F.lit(bounds.least), F.lit(bounds.greatest)
        )
        headers_df, text_df = (
            df.filter(in_bounds) for df in self.store.read_together("headers", "text")
        )
        stored_df = materialize(file_lookup.onto(headers_df))
        new_df = new_lines_df.filter(self._headers.name().isNotNull())
        return stored_df.unionByName(
            _filter_lines_in_ranges(text_df, _get_renamed_ranges(new_df, stored_df))
        )


def _get_renamed_ranges(
    new_headers_df: DataFrame, stored_headers_df: DataFrame
) -> LookupTable:
    """Return non-overlapping (file_id, start, end) ranges from a new header to the next stored one."""
    offset = F.col("byte_offset")
    tagged_df = stored_headers_df.withColumn("known", offset)
    headers_df = tagged_df.unionByName(new_headers_df, allowMissingColumns=True)
    reversed_df = headers_df.select(
        *LINE_KEY, "known", F.bitwise_not(offset).alias("from_end")
    )
    backfilled_df = forward_fill(reversed_df, "file_id", "from_end", {"next": "known"})
    end_offset = F.coalesce("next", F.lit(END_OF_FILE)).alias("end")
    grouped_headers = backfilled_df.filter(F.col("known").isNull()).groupBy(
        "file_id", end_offset
    )
    return LookupTable(grouped_headers.agg(F.min(offset).alias("start")), ["file_id"])


def _filter_lines_in_ranges(text_df: DataFrame, ranges: LookupTable) -> DataFrame:
    if not ranges.n_bytes:
        return text_df.filter(F.lit(False))
    file_ends_df = ranges.table.select(
        "file_id", F.lit(END_OF_FILE).alias("start")
    ).distinct()
    previous_end = F.lag("end", default=-1).over(
        Window.partitionBy("file_id").orderBy("start")
    )
    gaps_df = ranges.table.unionByName(file_ends_df, allowMissingColumns=True)
    gaps_df = gaps_df.withColumn("after", previous_end)
    gap_length = F.col("start").cast("double") - F.col("after")
    for gap in gaps_df.orderBy(gap_length.desc()).take(SKIPPED_STRETCHES):
        text_df = text_df.filter(
            f"file_id != {gap.file_id} OR byte_offset <= {gap.after} OR byte_offset >= {gap.start}"
        )
    in_range = F.col("byte_offset").between(F.col("start"), F.col("end"))
    return ranges.onto(text_df).filter(in_range).select(*text_df.columns)
