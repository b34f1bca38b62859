"""Test that building and listing an index shuffle its postings as little as possible."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import BROADCAST_THRESHOLD_KEY
from tests.support import corpora
from tests.support.compare import collect_sorted
from tests.support.traffic import shuffle_traffic
from wordloom.jobs.indexing import export_document_index
from wordloom.operators import postings
from wordloom.queries.indexes import document_index_import
from wordloom.sources.filesystem import ensure_deterministic, get_visible_size
from wordloom.sources.index_store import StoredIndex


def test_numbering_does_not_shuffle_long_posting_lists_with_large_dictionary(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set(BROADCAST_THRESHOLD_KEY, "4k")
    term_expr = "string(if(id % 49 = 0, id, id % 5)) term"
    postings_df = session.range(30_000).selectExpr(term_expr, "id doc", "1L tf")
    index = StoredIndex.write(postings_df, str(tmp_path / "index"), 2, ["doc"])
    with shuffle_traffic(session) as metrics:
        actual = collect_sorted(index.entries(numbered=True))
    pos_expr = "row_number() OVER (PARTITION BY term ORDER BY doc)"
    expected = postings_df.selectExpr(
        "term", pos_expr, "doc", "tf", "count(*) OVER (PARTITION BY term)"
    )
    assert actual == collect_sorted(expected)
    assert 0 < metrics.n_rows < 10_000


def test_listing_imported_index_does_not_shuffle_long_posting_lists(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BROADCAST_THRESHOLD_KEY, "4k")
    common_words = " ".join(map(corpora.word, range(20)))
    texts = [(doc, f"{common_words} {corpora.word(100 + doc)}") for doc in range(300)]
    entries_df = document_index_import(
        session, corpora.write(tmp_path, documents=texts)
    )
    with shuffle_traffic(session) as metrics:
        actual = collect_sorted(entries_df)
    expected = [
        (corpora.word(n), 300, doc + 1, doc, 1) for n in range(20) for doc in range(300)
    ]
    expected += [(corpora.word(100 + doc), 1, 1, doc, 1) for doc in range(300)]
    assert actual == sorted(expected)
    assert 0 < metrics.n_rows < 1000


def make_synthetic_lines(spark, n_lines, common_words):
    """Build lines containing `common_words` plus a rare word that recurs every 1,000 lines."""
    rare_word_expr = "translate(string(id % 1000), '0123456789', 'abcdefghij')"
    return spark.range(n_lines).selectExpr(
        "id", f"concat('{common_words} ', {rare_word_expr}) AS text"
    )


@pytest.mark.parametrize("common", ["", "the"])
def test_export_shuffles_each_posting_once(spark, tmp_path, common):
    documents = make_synthetic_lines(spark, 30_000, common)
    with shuffle_traffic(spark) as metrics:
        export_document_index(documents, str(tmp_path / "export"), 3, key="id")
    n_postings = 30_000 * (1 + len(common.split()))
    assert n_postings < metrics.n_rows < n_postings + 3000


@pytest.mark.parametrize("block_size", [7, 10_000])
def test_posting_list_split_across_tasks_matches_single_task_blocks(
    spark, every_task, block_size
):
    # Keys are unsorted, contain nulls, and each appears twice.
    lines = make_synthetic_lines(spark, 40_000, "the the of").selectExpr(
        "nullif(id % 5, 3) AS file_id",
        "nullif(id * 7919 % 20000, 0) AS byte_offset",
        "text",
    )
    key_cols = ["file_id", "byte_offset"]
    blocks = postings.build_inverted_index(lines, key_cols, block_size=block_size)
    pos_expr = "row_number() OVER (PARTITION BY term ORDER BY file_id, byte_offset) - 1"
    numbered = postings.compute_term_frequencies(lines, key_cols).selectExpr(
        "*",
        f"({pos_expr}) div {block_size} AS block_no",
        "count(*) OVER (PARTITION BY term) AS df",
    )
    sorted_postings = F.sort_array(F.collect_list(F.struct(*key_cols, "tf")))
    expected = numbered.groupBy("term", "block_no", "df").agg(sorted_postings)
    actual = blocks.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row[:-1] for row in actual) == sorted(expected.collect())
    assert len({row.task for row in actual if row.term == "the"}) > 1


def test_named_index_totals_cover_all_slices_of_long_posting_list(spark):
    lines = spark.range(30_000).selectExpr(
        "string(id % 20000) AS doc_name", "'the' AS line"
    )
    blocks = sorted(
        postings.build_named_inverted_index(lines, block_size=900).collect()
    )
    starts = range(1, 20_000, 900)
    assert [row[:4] for row in blocks] == [
        ("the", 30_000, 20_000, start) for start in starts
    ]
    expected = sorted((str(n), 1 + (n < 10_000)) for n in range(20_000))
    assert [posting for row in blocks for posting in row.postings] == expected


def test_only_nondeterministic_or_expensive_dataframes_are_materialised(
    spark, tmp_path
):
    spark.range(100).write.parquet(str(tmp_path / "ids"))
    scan = (
        spark.read.parquet(str(tmp_path / "ids"))
        .filter("id > 5")
        .selectExpr("id + 1 AS id")
    )
    assert ensure_deterministic(scan, "ids") is scan
    for df in (
        scan.limit(3),
        scan.distinct(),
        scan.select(F.monotonically_increasing_id()),
    ):
        assert ensure_deterministic(df, "ids") is not df


def test_stored_postings_stay_compact_with_many_documents(spark, tmp_path):
    postings_df = spark.range(600_000).selectExpr(
        "string(id % 30) term", "id * 3 doc", "1L tf"
    )
    index = StoredIndex.write(postings_df, str(tmp_path / "index"), 2, ["doc"])
    assert get_visible_size(spark, str(tmp_path / "index")).n_bytes < 600_000
    assert collect_sorted(index.lookup(["17"]), "doc") == [
        (n * 3,) for n in range(17, 600_000, 30)
    ]
