"""Queries that build, persist, export, merge, update and search inverted indexes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.jobs import indexing, segments
from wordloom.jobs.editable_index import editable_term_index
from wordloom.operators import postings
from wordloom.operators.lines import LINE_KEY, deduplicate_lines
from wordloom.operators.search import get_top_postings_by_tf
from wordloom.plans.lineage import collect_aggregates
from wordloom.plans.sizing import get_shuffle_partitions
from wordloom.queries import sql
from wordloom.sources.filesystem import (
    as_table,
    resolve_output_path,
    create_scratch_folder,
)
from wordloom.sources.index_store import LINE_POSTINGS_SCHEMA, StoredIndex
from wordloom.sources.index_text import read_index_text
from wordloom.sources.sequence_files import read_index_sequence_files
from wordloom.sources.sorted_parts import SortedParts
from wordloom.sources.tables import read_table, read_text_table
from wordloom.sources.text_files import write_files, write_chunked_files

# Each partition is a directory with any number of files, so this does not limit parallelism.
INDEX_PARTS = 4
BLOCK_SIZE = 128
MICROS_PER_HOUR = 3_600_000_000


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term in each document."""
    return postings.compute_term_frequencies(
        read_text_table(spark, data_dir, "documents"), ["doc_id"]
    )


TERM_FREQUENCIES_SQL = f"""
SELECT term, doc_id, count(*) AS tf FROM {sql.explode_words("documents", "text")} GROUP BY ALL"""


def document_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that contain each term, without building posting lists."""
    return postings.compute_document_frequencies(
        deduplicate_lines(read_table(spark, data_dir, "text_lines"))
    )


DOCUMENT_FREQUENCIES_SQL = f"SELECT * FROM {sql.LINE_DICTIONARY}"


def tf_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of article counts by term frequency for each term."""
    articles = read_text_table(spark, data_dir, "articles")
    return postings.compute_tf_histogram(
        postings.compute_term_frequencies(articles, ["article_id"])
    )


TF_HISTOGRAMS_SQL = (
    f"SELECT term, tf, count(*) AS n_docs FROM {sql.ARTICLE_POSTINGS} GROUP BY ALL"
)


def line_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the lines of raw files by file and byte offset, then persist and reload the index."""
    scratch_dir = create_scratch_folder(spark, "line-index")
    write_files(read_table(spark, data_dir, "text_files"), f"{scratch_dir}/files")
    index = indexing.build_line_index(
        spark,
        INDEX_PARTS,
        f"{scratch_dir}/files",
        f"{scratch_dir}/index",
        ids_from_names=True,
    )
    return index.entries(numbered=True).select("term", "df", "pos", *LINE_KEY, "tf")


LINE_INDEX_SQL = f"""
SELECT term, count(*) OVER (PARTITION BY term) AS df,
       row_number() OVER (PARTITION BY term ORDER BY file_id, byte_offset) AS pos,
       file_id, byte_offset, tf
FROM (SELECT term, file_id, byte_offset, count(*) AS tf
      FROM {sql.explode_words(sql.FILE_LINES)} GROUP BY ALL)"""


def named_index_job(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Index the named documents in text files, export the index as text and read it back."""
    source_path = resolve_output_path(spark, "files")
    export_path = resolve_output_path(spark, "index", store)
    write_chunked_files(read_table(spark, data_dir, "section_lines"), source_path)
    indexing.build_named_index(
        spark, INDEX_PARTS, source_path, export_path, input_format="text-pieces"
    )
    return read_index_text(spark, export_path)


NAMED_INDEX_SQL = f"""
SELECT term, (sum(n_lines) OVER list)::BIGINT AS df, count(*) OVER list AS n_docs,
       row_number() OVER (list ORDER BY doc_name) AS pos, doc_name, tf
FROM {sql.NAMED_POSTINGS} WINDOW list AS (PARTITION BY term)"""


def index_lookup_job(
    spark: SparkSession, data_dir: str, term: str = "silver"
) -> DataFrame:
    """Persist the line index, then report a term's postings and histogram using only the index."""
    report = indexing.look_up_term(spark, _store_line_index(spark, data_dir), term)
    return report.postings.select("term", "df", *LINE_KEY, "tf", "n_docs_with_tf")


TERM_REPORT_SQL = f"""
SELECT term, df, file_id, byte_offset, tf, count(*) OVER (PARTITION BY tf) AS n_docs_with_tf
FROM {sql.LINE_POSTINGS} WHERE term = 'silver'"""


def lookup_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the line index, then look up the postings of all requested terms."""
    index = StoredIndex(spark, _store_line_index(spark, data_dir), LINE_POSTINGS_SCHEMA)
    matched_postings = index.lookup_all(read_table(spark, data_dir, "term_lookups"))
    return matched_postings.select("term", "df", *LINE_KEY, "tf")


REQUESTED_POSTINGS_SQL = f"""
SELECT term, df, file_id, byte_offset, tf
FROM {sql.LINE_POSTINGS} WHERE term IN (SELECT term FROM term_lookups)"""


def inverted_index(
    spark: SparkSession, data_dir: str, block_size: int = 4096
) -> DataFrame:
    """Index documents by ID, splitting each posting list into sorted blocks of bounded size."""
    documents = read_text_table(spark, data_dir, "documents").withColumnRenamed(
        "doc_id", "doc"
    )
    return postings.build_inverted_index(documents, ["doc"], block_size=block_size)


DOCUMENT_INDEX_BLOCKS_SQL = f"""
SELECT term, block_no, df, list({{'doc': doc_id, 'tf': tf}} ORDER BY doc_id) AS postings
FROM (SELECT *, count(*) OVER (PARTITION BY term) AS df,
             (row_number() OVER (PARTITION BY term ORDER BY doc_id) - 1) // 4096 AS block_no
      FROM ({TERM_FREQUENCIES_SQL}))
GROUP BY ALL"""


def document_index_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the document index as SequenceFiles and read it back with one row per term.

    Posting lists are serialized in blocks of bounded size. Only the final step concatenates a
    term's blocks into a single value, and it rejects lists that are too long to fit. Use
    `document_index_import` for lists of any length.
    """
    export_path = f"{create_scratch_folder(spark, 'index-exchange')}/index"
    num_partitions = get_shuffle_partitions(spark)
    indexing.export_document_index(
        read_text_table(spark, data_dir, "documents"), export_path, num_partitions
    )
    return postings.assemble_posting_lists(
        read_index_sequence_files(spark, export_path)
    )


DOCUMENT_INDEX_SQL = f"""
SELECT term, count(*) AS df, list({{'doc': doc_id, 'tf': tf}} ORDER BY doc_id) AS postings
FROM ({TERM_FREQUENCIES_SQL}) GROUP BY ALL"""


def document_index_import(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Import exported SequenceFiles into a stored index and return its numbered postings.

    Posting lists may be of any length, and each one is checked for missing blocks.
    """
    export_path = resolve_output_path(spark, "export")
    index_path = resolve_output_path(spark, "index", store)
    documents = read_text_table(spark, data_dir, "documents")
    indexing.export_document_index(
        documents, export_path, get_shuffle_partitions(spark)
    )
    index = indexing.import_document_index(spark, INDEX_PARTS, export_path, index_path)
    return index.entries(numbered=True).select("term", "df", "pos", "doc", "tf")


DOCUMENT_POSTINGS_SQL = f"""
SELECT term, count(*) OVER list AS df, row_number() OVER (list ORDER BY doc_id) AS pos,
       doc_id AS doc, tf
FROM ({TERM_FREQUENCIES_SQL}) WINDOW list AS (PARTITION BY term)"""


def exported_index_lookup(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Export the article index as SequenceFiles and serve all term lookups from those files."""
    export_path = resolve_output_path(spark, "export", store)
    articles = read_text_table(spark, data_dir, "articles")
    indexing.export_document_index(
        articles, export_path, get_shuffle_partitions(spark), key="article_id"
    )
    matched_postings = indexing.look_up_exported(
        read_table(spark, data_dir, "term_lookups"), export_path
    )
    return matched_postings.withColumnRenamed("doc", "article_id")


REQUESTED_ARTICLE_POSTINGS_SQL = f"""
SELECT term, count(*) OVER (PARTITION BY term) AS df, article_id, tf
FROM {sql.ARTICLE_POSTINGS} WHERE term IN (SELECT term FROM term_lookups)"""


def positional_index(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Persist the positions of each term in each article, for phrase and proximity queries."""
    return store_positional_index(
        read_text_table(spark, data_dir, "articles"), store
    ).rows()


def store_positional_index(
    articles: DataFrame, store: str | None = None
) -> SortedParts:
    """Build, persist and return the positional index of the articles."""
    positional_postings = as_table(
        postings.build_positional_postings(articles, ["article_id"]), "positions"
    )
    path = resolve_output_path(articles.sparkSession, "index", store)
    return SortedParts.write(
        positional_postings, path, INDEX_PARTS, "term", ["article_id"]
    )


POSITIONAL_INDEX_SQL = f"""
SELECT term, article_id, count(*) AS tf, list(pos ORDER BY pos) AS positions
FROM {sql.explode_words("articles", "text")} GROUP BY ALL"""


def posting_blocks(
    spark: SparkSession,
    data_dir: str,
    block_size: int = BLOCK_SIZE,
    store: str | None = None,
) -> DataFrame:
    """Persist the line index in blocks of bounded size and return each block's skip data."""
    return _store_blocks(spark, data_dir, block_size, store).rows().drop("postings")


SKIP_DATA_SQL = f"""
SELECT term, place // 128 AS block_no, count(*) AS n_postings,
       arg_min(file_id, place) AS first_file_id, arg_min(byte_offset, place) AS first_offset,
       arg_max(file_id, place) AS last_file_id, arg_max(byte_offset, place) AS last_offset,
       max(tf) AS max_tf, df
FROM (SELECT *, row_number() OVER (PARTITION BY term ORDER BY file_id, byte_offset) - 1 AS place
      FROM {sql.LINE_POSTINGS})
GROUP BY ALL"""


def densest_lines(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` lines by term frequency per requested term, using block skip data."""
    requests = read_table(spark, data_dir, "term_lookups")
    return get_top_postings_by_tf(
        _store_blocks(spark, data_dir, BLOCK_SIZE), requests, k
    )


DENSEST_LINES_SQL = f"""
SELECT term, file_id, byte_offset, tf,
       row_number() OVER (PARTITION BY term ORDER BY tf DESC, file_id, byte_offset) AS rank
FROM ({REQUESTED_POSTINGS_SQL}) QUALIFY rank <= 10"""


def line_index_audit(
    spark: SparkSession, data_dir: str, age_in_hours: int = 168
) -> DataFrame:
    """Persist the line index as of `age_in_hours` before the last load and flag stale files."""
    lines = read_table(spark, data_dir, "text_lines")
    loaded_at_micros = F.unix_micros("loaded_at")
    cutoff = (
        collect_aggregates(lines, last=F.max(loaded_at_micros)).last or 0
    ) - age_in_hours * MICROS_PER_HOUR
    snapshot_lines = deduplicate_lines(lines.filter(loaded_at_micros <= cutoff))
    index = indexing.index_lines(
        snapshot_lines, resolve_output_path(spark, "index"), INDEX_PARTS
    )
    return indexing.audit_line_index(index, deduplicate_lines(lines))


INDEXED_WORDS_PER_FILE_SQL = f"""
WITH aged AS (
    SELECT DISTINCT file_id, byte_offset, line,
           max(epoch_us(loaded_at)) OVER () - epoch_us(loaded_at) >= 168 * 3600000000 AS is_old
    FROM text_lines)
SELECT file_id, count(*) AS n_words, count(*) FILTER (is_old) AS n_indexed,
       bool_and(is_old) AS is_current
FROM {sql.explode_words("aged")} GROUP BY ALL"""


def index_segment_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the named documents into daily segments, then merge the segments into one index."""
    scratch_dir = create_scratch_folder(spark, "segments")
    segments.write_daily_segments(
        read_table(spark, data_dir, "section_lines"), f"{scratch_dir}/daily"
    )
    merged_index = segments.merge_segments(
        spark, INDEX_PARTS, f"{scratch_dir}/daily", f"{scratch_dir}/merged"
    )
    return merged_index.entries().select("term", "doc_name", "tf", "n_segments", "df")


MERGED_SEGMENTS_SQL = f"""
WITH days AS (
    SELECT file_id, {sql.utc_date("max(loaded_at)")} AS segment FROM section_lines GROUP BY ALL)
SELECT term, doc_name, tf, n_segments, (sum(n_lines) OVER (PARTITION BY term))::BIGINT AS df
FROM (SELECT term, doc_name, count(*) AS tf, count(DISTINCT segment) AS n_segments,
             count(DISTINCT (file_id, byte_offset)) AS n_lines
      FROM {sql.explode_words(sql.NAMED_LINES)} JOIN days USING (file_id) GROUP BY ALL)"""


def article_index_upsert(
    spark: SparkSession, data_dir: str, n_loads: int = 3
) -> DataFrame:
    """Index a snapshot of the articles, then upsert their edits in `n_loads` batches."""
    index = editable_term_index(spark, create_scratch_folder(spark, "article-index"))
    index.index_snapshot(read_text_table(spark, data_dir, "articles"))
    index.apply_in_loads(read_table(spark, data_dir, "article_edits"), n_loads)
    return postings.with_document_frequency(index.entries())


EDITED_INDEX_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY term) AS df
FROM (SELECT term, article_id, count(*) AS tf
      FROM {sql.explode_words(sql.EDITED_ARTICLES, "text")} GROUP BY ALL)"""


def _store_line_index(spark: SparkSession, data_dir: str) -> str:
    path = f"{create_scratch_folder(spark, 'line-index')}/index"
    indexing.index_lines(
        deduplicate_lines(read_table(spark, data_dir, "text_lines")), path, INDEX_PARTS
    )
    return path


def _store_blocks(
    spark: SparkSession, data_dir: str, block_size: int, store: str | None = None
) -> SortedParts:
    lines = deduplicate_lines(read_table(spark, data_dir, "text_lines"))
    blocks = postings.with_skip_data(
        postings.build_inverted_index(lines, LINE_KEY, "line", block_size)
    )
    path = resolve_output_path(spark, "index", store)
    return SortedParts.write(
        as_table(blocks, "blocks"), path, INDEX_PARTS, "term", ["block_no"]
    )
