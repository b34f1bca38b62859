"""Queries that ingest raw files and dumps into tables of lines, words and articles."""

from pyspark.sql import DataFrame, SparkSession

from wordloom.jobs.articles import load_articles
from wordloom.operators import lines, sections
from wordloom.operators.dumps import STANDARD_ENVELOPE, Envelope
from wordloom.operators.lines import LINE_KEY
from wordloom.operators.sections import STANDARD_HEADERS, HeaderFormat
from wordloom.queries import sql
from wordloom.sources.filesystem import resolve_output_path
from wordloom.sources.sorted_parts import PARTITION_COLUMN, SortedParts
from wordloom.sources.tables import read_table
from wordloom.sources.text_files import NumberedFiles, write_files


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into lines, numbered from 1."""
    return lines.split_into_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


DOCUMENT_LINES_SQL = rf"""
SELECT doc_id, generate_subscripts(parts, 1)::INT AS line_no, unnest(parts) AS line
FROM (SELECT doc_id, {sql.split_lines("body")} AS parts
      FROM (SELECT doc_id, regexp_replace(text, '(\r\n|\r|\n)$', '') AS body
            FROM documents WHERE text <> ''))"""


def read_lines_with_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the stored files to a directory and read each line with its byte offset."""
    files_dir = resolve_output_path(spark, "files")
    write_files(read_table(spark, data_dir, "text_files"), files_dir)
    return NumberedFiles(spark, files_dir, ids_from_names=True).lines()


LINE_OFFSETS_SQL = f"SELECT * FROM {sql.FILE_LINES}"


def load_article_dumps(
    spark: SparkSession,
    data_dir: str,
    envelope: Envelope = STANDARD_ENVELOPE,
    strict: bool = False,
    store: str | None = None,
) -> DataFrame:
    """Parse all dump shards into one persisted table, quarantining malformed lines."""
    dump_lines = read_table(spark, data_dir, "dump_lines").drop("loaded_at")
    parsed_df = load_articles(
        dump_lines, resolve_output_path(spark, "articles", store), envelope, strict
    )
    return parsed_df.select("shard_id", "line_no", "status", "title", "text")


PARSED_DUMPS_SQL = f"SELECT * FROM {sql.PARSED_DUMPS}"


def assign_sections(
    spark: SparkSession,
    data_dir: str,
    headers: HeaderFormat = STANDARD_HEADERS,
    strict: bool = False,
    store: str | None = None,
) -> DataFrame:
    """Label each line with its latest header's document name and quarantine truncated headers."""
    lines_df = read_table(spark, data_dir, "section_lines").select(*LINE_KEY, "line")
    truncated_headers = sections.find_truncated_headers(lines_df, headers, strict)
    truncated_headers.write.parquet(resolve_output_path(spark, "quarantine", store))
    return sections.assign_sections(lines_df, headers).select(
        *LINE_KEY, "doc_name", "line"
    )


NAMED_LINES_SQL = f"SELECT * FROM {sql.NAMED_LINES}"


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each line into an array of lowercase words."""
    return lines.tokenize(
        read_table(spark, data_dir, "text_lines").select(*LINE_KEY, "line")
    )


LINE_WORDS_SQL = (
    f"SELECT file_id, byte_offset, {sql.tokenize('line')} AS words FROM text_lines"
)


def write_sorted_partitions(
    spark: SparkSession, data_dir: str, parts: int = 8
) -> DataFrame:
    """Write sorted lines partitioned by file ID and return them with partition and row numbers."""
    lines_df = read_table(spark, data_dir, "text_lines").select(*LINE_KEY, "line")
    path = resolve_output_path(spark, "parts")
    return SortedParts.write(
        lines_df, path, parts, "file_id", ["byte_offset"]
    ).numbered(PARTITION_COLUMN, "row_no")
