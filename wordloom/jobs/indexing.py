"""Jobs that build inverted indexes from files and look up terms in them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import words
from wordloom.jobs.arguments import validate_job_args
from wordloom.operators import postings
from wordloom.operators.lines import LINE_KEY
from wordloom.operators.sections import (
    STANDARD_HEADERS,
    HeaderFormat,
    assign_sections,
    find_truncated_headers,
)
from wordloom.sources.filesystem import DELTA_ENCODING_OPTIONS, as_table
from wordloom.sources.index_store import LINE_POSTINGS_SCHEMA, StoredIndex
from wordloom.sources.index_text import write_index_text
from wordloom.sources.sequence_files import (
    read_index_sequence_files,
    read_requested_blocks,
    write_index_sequence_files,
)
from wordloom.sources.text_files import NumberedFiles

INPUT_FORMATS = ("text", "text-pieces", "parquet")
EXCHANGE_BLOCK_SIZE = 4096


@dataclass(frozen=True)
class TermReport:
    """The lookup result for one term. A term missing from the index has df 0 and no rows."""

    df: int
    postings: DataFrame
    histogram: DataFrame

    @classmethod
    def of(cls, term_postings: DataFrame) -> "TermReport":
        """Build a report from one term's postings, which must include a `df` column."""
        first_row = term_postings.select("df").first()
        return cls(
            df=first_row.df if first_row else 0,
            postings=postings.with_tf_histogram_counts(term_postings),
            histogram=postings.compute_tf_histogram(term_postings).select(
                "tf", "n_docs"
            ),
        )


def index_lines(
    lines: DataFrame, path: str, parts: int, **side_tables: DataFrame
) -> StoredIndex:
    """Write an index that treats each (file_id, byte_offset, line) row as a document."""
    line_postings = as_table(
        postings.compute_term_frequencies(lines, LINE_KEY, "line"), "postings"
    )
    return StoredIndex.write(line_postings, path, parts, LINE_KEY, **side_tables)


def build_line_index(
    spark: SparkSession,
    parts: int,
    input_path: str,
    output_path: str,
    ids_from_names: bool = False,
) -> StoredIndex:
    """Index the lines of a text file or directory, keyed by file ID and byte offset.

    Files may be compressed with any codec available to the session. IDs are assigned in path order
    unless `ids_from_names` is set, and the paths are stored in the side table `files`. A corrupt
    file fails the job before anything is indexed, with an error that names the file.
    """
    validate_job_args(spark, parts, input_path, output_path)
    files = NumberedFiles(spark, input_path, ids_from_names)
    return index_lines(files.lines(), output_path, parts, files=files.table)


def compute_file_stats(index: StoredIndex) -> DataFrame:
    """Return (file_id, n_terms, n_postings, n_words, last_offset) for each file with postings."""
    return (
        index.postings()
        .groupBy("file_id")
        .agg(
            F.count_distinct("term").alias("n_terms"),
            F.count("*").alias("n_postings"),
            F.sum("tf").alias("n_words"),
            F.max("byte_offset").alias("last_offset"),
        )
    )


def build_named_index(
    spark: SparkSession,
    parts: int,
    input_path: str,
    output_path: str,
    input_format: str = "text",
    headers: HeaderFormat = STANDARD_HEADERS,
    strict: bool = False,
) -> None:
    """Index documents named by their header lines, and export one text line per term.

    `input_format` is "text" for a file or directory, "text-pieces" for a directory with one
    subdirectory of chunks per file, or "parquet" for a table of (file_id, byte_offset, line).
    Text is read only once. Headers too short to contain a name go to the side table `quarantine`,
    or fail the job if `strict` is set.
    """
    validate_job_args(spark, parts, input_path, output_path)
    if input_format not in INPUT_FORMATS:
        raise ValueError(
            f"input_format must be one of {INPUT_FORMATS}, not {input_format!r}"
        )
    side_tables = {}
    if input_format == "parquet":
        lines = spark.read.parquet(input_path).select(*LINE_KEY, "line")
    else:
        files = NumberedFiles(
            spark, input_path, in_pieces=input_format == "text-pieces"
        )
        side_tables["files"] = files.table
        lines = as_table(files.lines(), "lines")
    side_tables["quarantine"] = find_truncated_headers(lines, headers, strict)
    index = postings.build_named_inverted_index(assign_sections(lines, headers))
    write_index_text(index, output_path, parts, **side_tables)


def export_document_index(
    documents: DataFrame,
    path: str,
    parts: int,
    key: str = "doc_id",
    text_col: str = "text",
    compression: str | None = None,
) -> None:
    """Index a table by its integer `key` column, and export the index as SequenceFiles."""
    keyed_docs = documents.select(
        F.col(key).cast("long").alias("doc"), F.col(text_col).alias("text")
    )
    blocks = postings.build_inverted_index(
        keyed_docs, ["doc"], block_size=EXCHANGE_BLOCK_SIZE
    )
    write_index_sequence_files(blocks, path, parts, compression)


def import_document_index(
    spark: SparkSession, parts: int, input_path: str, output_path: str
) -> StoredIndex:
    """Load an index from SequenceFiles, and store it as sorted (term, doc, tf) rows for lookups.

    Posting lists are never collected into one row, so their length is not limited. A missing or
    duplicate block fails the job with an error that names the term, and nothing is stored.
    """
    validate_job_args(spark, parts, input_path, output_path)
    blocks = as_table(
        read_index_sequence_files(spark, input_path), "blocks", **DELTA_ENCODING_OPTIONS
    )
    postings.validate_posting_blocks(blocks)
    flat_postings = blocks.select("term", F.inline("postings"))
    return StoredIndex.write(flat_postings, output_path, parts, ["doc"])


def look_up_term(
    spark: SparkSession,
    index_path: str,
    term: str,
    expected_schema: str = LINE_POSTINGS_SCHEMA,
) -> TermReport:
    """Return a term's document frequency, postings and term frequency histogram.

    An index whose postings do not match `expected_schema` is rejected.
    """
    return TermReport.of(StoredIndex(spark, index_path, expected_schema).lookup([term]))


def look_up_exported(requests: DataFrame, export_path: str) -> DataFrame:
    """Return (term, df, doc, tf) for a table of terms, reading directly from a SequenceFile index.

    Terms are deduplicated and matched exactly. Posting lists are never collected into one row, so
    their length is not limited. A missing or duplicate block raises an error that names the term.
    """
    blocks = read_requested_blocks(requests, export_path)
    postings.validate_posting_blocks(blocks)
    return blocks.select("term", "df", F.inline("postings"))


def audit_line_index(index: StoredIndex, lines: DataFrame) -> DataFrame:
    """Return (file_id, n_words, n_indexed, is_current), showing which files need reindexing.

    Each word occurrence adds a hash of its term and byte offset to its file's checksum, and each
    posting subtracts that hash tf times. Only the partial sums are shuffled, not the postings.
    """
    occurrences = lines.select(F.explode(words("line")).alias("term"), *LINE_KEY)
    source_counts = occurrences.withColumn("found", F.lit(1))
    combined = source_counts.unionByName(
        index.postings(), allowMissingColumns=True
    ).fillna(0)
    posting_hash = F.xxhash64("term", "byte_offset").cast("decimal(19)")
    return combined.groupBy("file_id").agg(
        F.sum("found").alias("n_words"),
        F.sum("tf").alias("n_indexed"),
        (F.sum(posting_hash * (F.col("found") - F.col("tf"))) == 0).alias("is_current"),
    )
