"""Tests for streaming jobs under restarts, replayed batches and out-of-order data."""

import shutil

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import corpora
from tests.support.compare import assert_matches_sql, collect_sorted
from tests.support.corpora import at, make_dump_line, header
from wordloom import cli
from wordloom.errors import InvalidStoreError
from wordloom.jobs.indexing import index_lines
from wordloom.operators.keywords import KeywordLists
from wordloom.operators.lines import deduplicate_lines
from wordloom.queries import streams
from wordloom.sources.tables import read_table
from wordloom.streaming.arrivals import read_input_stream
from wordloom.streaming.indexes import LineIndex, NamedIndex
from wordloom.streaming.job import ROCKSDB_STATE_SETTINGS
from wordloom.streaming.keywords import EditedKeywordIndex, KeywordRanking
from wordloom.streaming.search import SearchAlerts, TermAnswers
from wordloom.streaming.word_statistics import DailyWordCounts, NextWordFrequencies


class StreamInputDir:
    def __init__(self, spark, path):
        self.spark, self.folder = spark, path
        path.mkdir()

    def deliver(self, table, rows):
        file_index = len(list(self.folder.iterdir()))
        corpora.write_table(self.folder / f"{file_index}.parquet", table, rows)

    def feed(self, job, rows):
        """Write the rows to the input directory and run the job until it has processed them."""
        self.deliver(job.source, rows)
        job.catch_up(self.arrivals(job))

    def arrivals(self, job):
        return read_input_stream(self.spark, str(self.folder), job.source)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputDir(spark, tmp_path / "inbox")


@pytest.fixture
def job_folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture(scope="module")
def fixed_inputs(spark, awkward_corpus, tmp_path_factory):
    lines = deduplicate_lines(read_table(spark, awkward_corpus, "text_lines"))
    return {
        "index": index_lines(lines, str(tmp_path_factory.mktemp("lines") / "index"), 2),
        "keyword_lists": KeywordLists(
            read_table(spark, awkward_corpus, "keyword_lists")
        ),
        "articles": read_table(spark, awkward_corpus, "articles"),
        "saved_searches": read_table(spark, awkward_corpus, "saved_searches"),
    }


SQL_BY_JOB = {
    NextWordFrequencies: streams.NEXT_WORD_FREQUENCIES_SQL,
    DailyWordCounts: streams.DAILY_WORD_COUNTS_SQL,
    LineIndex: streams.LINE_POSTINGS_SQL,
    NamedIndex: streams.NAMED_POSTINGS_SQL,
    KeywordRanking: streams.DUMP_RANKING_SQL,
    EditedKeywordIndex: streams.EDITED_MENTION_COUNTS_SQL,
    TermAnswers: streams.TERM_ANSWERS_SQL,
    SearchAlerts: streams.SEARCH_ALERTS_SQL,
}


@pytest.mark.parametrize("name", cli.STREAM_JOBS)
def test_results_are_independent_of_restarts_and_arrival_order(
    spark, inbox, job_folder, fixed_inputs, awkward_corpus, name
):
    make_job, input_names = cli.STREAM_JOBS[name]
    rows = corpora.EDGE_CASE_TABLES[make_job.source]
    # Split adjacent rows (a row and its duplicate, or a header and its text) across batches.
    for batch in (rows[0::2], rows[1::2]):
        job = make_job(
            spark, job_folder, *[fixed_inputs[input_name] for input_name in input_names]
        )
        inbox.feed(job, batch)
    assert_matches_sql(job.result().toArrow(), SQL_BY_JOB[make_job], awkward_corpus)


@pytest.mark.parametrize("stored_before_the_stop", [False, True])
@pytest.mark.parametrize("make_job", [NextWordFrequencies, LineIndex])
def test_interrupted_batch_is_applied_exactly_once(
    spark,
    inbox,
    job_folder,
    awkward_corpus,
    monkeypatch,
    make_job,
    stored_before_the_stop,
):
    rows = corpora.EDGE_CASE_TABLES["text_lines"]
    failing_job = make_job(spark, job_folder)
    original_apply = failing_job.store.apply

    def failing_apply(load_name, build_changes):
        if stored_before_the_stop:
            original_apply(load_name, build_changes)
        raise OSError("the cluster went away")

    monkeypatch.setattr(failing_job.store, "apply", failing_apply)
    with pytest.raises(StreamingQueryException):
        inbox.feed(failing_job, rows[0::2])

    resumed_job = make_job(spark, job_folder)
    inbox.feed(resumed_job, rows[1::2])
    assert resumed_job.store.applied_loads() == ["batch-0", "batch-1"]
    assert_matches_sql(
        resumed_job.result().toArrow(), SQL_BY_JOB[make_job], awkward_corpus
    )


def test_resuming_without_checkpoint_raises(spark, inbox, job_folder, tmp_path):
    inbox.feed(NextWordFrequencies(spark, job_folder), [(1, 0, "red fox")])
    shutil.copytree(
        job_folder, tmp_path / "copy", ignore=shutil.ignore_patterns("_checkpoint")
    )
    with pytest.raises(InvalidStoreError, match="lost its checkpoint"):
        inbox.feed(
            NextWordFrequencies(spark, str(tmp_path / "copy")), [(1, 9, "red hen")]
        )


def test_line_index_is_searchable_between_batches(spark, inbox, job_folder):
    job = LineIndex(spark, job_folder)
    inbox.feed(job, [(1, 0, "red fox")] * 1000)
    assert collect_sorted(job.lookup(["fox"])) == [("fox", 1, 0, 1, 1)]
    inbox.feed(job, [(1, 0, "red fox"), (2, 0, "fox fox")])
    assert collect_sorted(job.lookup(["fox"])) == [
        ("fox", 1, 0, 1, 2),
        ("fox", 2, 0, 2, 2),
    ]
    assert all(
        spark.conf.get(setting, None) is None for setting in ROCKSDB_STATE_SETTINGS
    )


def test_late_header_reassigns_only_lines_in_its_section(spark, inbox, job_folder):
    job = NamedIndex(spark, job_folder)
    inbox.feed(
        job, [(1, 0, "owl"), (1, 50, "fox fox"), (1, 90, header("b")), (1, 200, "hen")]
    )
    assert collect_sorted(job.result()) == [
        ("fox", "default", 2),
        ("hen", "b", 1),
        ("owl", "default", 1),
    ]
    inbox.feed(job, [(1, 10, header("a")), (1, 60, "fox"), (1, 70, "###short")])
    assert collect_sorted(job.result()) == [
        ("fox", "a", 3),
        ("hen", "b", 1),
        ("owl", "default", 1),
    ]
    assert collect_sorted(job.quarantine()) == [(1, 70, "###short")]


@pytest.mark.parametrize("skipped", [1, 50])
def test_late_header_rereads_only_its_section(
    spark, inbox, job_folder, monkeypatch, skipped
):
    monkeypatch.setattr("wordloom.streaming.indexes.SKIPPED_STRETCHES", skipped)
    job = NamedIndex(spark, job_folder)
    inbox.feed(
        job,
        [(1, 10 * n, header("old") if n % 100 == 0 else "fox") for n in range(10_000)],
    )
    late_headers = [(1, offset, header("new")) for offset in (975, 985, 4995, 99_985)]
    reread_lines = job._context_of(
        spark.createDataFrame(late_headers, ["file_id", "byte_offset", "line"])
    )
    assert collect_sorted(reread_lines.filter("line = 'fox'"), "byte_offset") == [
        (980,),
        (990,),
        (99_990,),
    ]


def test_rankings_are_published_after_each_batch(spark, inbox, job_folder):
    job = KeywordRanking(spark, job_folder, KeywordLists.of(spark, ["Java", "Perl"]))
    columns = ("rank", "keyword", "n_articles")
    assert collect_sorted(job.result(), *columns) == [(1, "Perl", 0), (2, "Java", 0)]
    inbox.feed(
        job, [(1, 1, make_dump_line("", "Java")), (1, 2, "Perl without an envelope")]
    )
    assert collect_sorted(job.result(), *columns) == [(1, "Java", 1), (2, "Perl", 0)]
    assert collect_sorted(job.quarantine(), "line_no", "status") == [
        (2, "no_separator")
    ]


def test_running_job_quarantines_late_and_undated_lines(spark, inbox, job_folder):
    job = DailyWordCounts(spark, job_folder)
    query = job.start(inbox.arrivals(job), every="100 milliseconds")
    try:
        event_times = {"punctual": at(0), "late": at(-0.01), "undated": None}
        inbox.deliver(
            job.source,
            [(1, 0, line, None, t, at(1)) for line, t in event_times.items()],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(job.result()) == [(at(0).date(), "punctual", 1)]
    assert collect_sorted(job.set_aside(), "line", "reason") == [
        ("late", "late"),
        ("undated", "undated"),
    ]


def test_streaming_job_runs_from_cli(spark, inbox, job_folder, awkward_corpus, capsys):
    inbox.deliver("text_lines", [(1, 0, "Silver!")])
    command = ["stream", "search-alerts", str(inbox.folder), job_folder]
    assert cli.main(command) == 1
    assert "--corpus" in capsys.readouterr().err
    assert cli.main([*command, "--corpus", awkward_corpus]) == 0
    assert collect_sorted(spark.read.parquet(f"{job_folder}/*/table=alerts")) == [
        (10, 1, 0, "Silver!")
    ]
