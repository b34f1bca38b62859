"""End-to-end tests of the batch jobs, run through the CLI on real files."""

import json
import zlib

import pytest

from tests.support import corpora
from tests.support.compare import collect_sorted
from tests.support.corpora import make_dump_line, header
from wordloom import cli
from wordloom.errors import BatchConflictError, InvalidStoreError
from wordloom.jobs import indexing, segments
from wordloom.jobs.editable_index import editable_term_index
from wordloom.jobs.incremental_pairs import PairCountTable
from wordloom.models.topic_classifier import TopicClassifier
from wordloom.queries.indexes import line_index_audit
from wordloom.sources.index_store import StoredIndex
from wordloom.sources.index_text import read_index_text
from wordloom.sources.keyword_index import KeywordIndex
from wordloom.sources.pair_files import read_pair_files
from wordloom.sources.sequence_files import read_index_sequence_files
from wordloom.sources.tables import read_table, get_table_path

PLAIN_TEXT = "The cat, the CAT sat.\n\ncat\n42 -- !!\nCaf\u00e9: the cat\nsat the\n"
PAIRS = [("caf", "the"), ("cat", "sat"), ("cat", "the"), ("sat", "the"), ("the", "cat")]
SECTIONED_TEXT = f"red fox\n{header('9')}\nred red hen\nred\n{header('10')}\nfox red\n{header('9')}\nhen"


@pytest.fixture
def run(spark):
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def text_file(tmp_path):
    path = tmp_path / "plain.txt"
    path.write_text(PLAIN_TEXT, encoding="utf-8")
    return path


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def text_of(part):
    return "".join(file.read_text() for file in sorted(part.glob("part-*")))


def read_json_output(capsys):
    return [json.loads(line) for line in capsys.readouterr().out.splitlines()]


@pytest.mark.parametrize(
    ("command", "values"),
    [
        ("pairs", ["1", "1", "1", "1", "3"]),
        ("stripes", ["1", "1", "1", "1", "3"]),
        ("relfreq-occurrences", ["1.0", "0.25", "0.25", "0.5", "0.75"]),
        ("relfreq-successors", ["1.0", "0.5", "0.5", "1.0", "1.0"]),
    ],
)
@pytest.mark.parametrize("n_parts", [1, 9])
def test_pair_jobs_write_requested_number_of_sorted_partitions(
    run, text_file, output, command, values, n_parts
):
    assert run(command, n_parts, text_file, output) == 0
    parts = [
        [tuple(line.split("\t")) for line in text_of(part).splitlines()]
        for part in output.glob("part-*")
    ]
    assert len(parts) == n_parts and (output / "_SUCCESS").exists()
    assert all(part == sorted(part) for part in parts)
    written_rows = sorted(row for part in parts for row in part)
    assert written_rows == [(*pair, value) for pair, value in zip(PAIRS, values)]
    if command != "pairs":
        assert sum(any(w1 == "cat" for w1, _, _ in part) for part in parts) == 1


def test_hot_key_is_written_by_multiple_tasks_and_empty_partitions_exist(
    spark, run, tmp_path, output, every_task
):
    successors = [corpora.word(n) for n in range(2000)]
    (tmp_path / "large.txt").write_text(
        "".join(f"the {w2}\n" for w2 in reversed(successors))
    )
    assert run("stripes", 3, tmp_path / "*.txt", output) == 0
    parts = sorted(output.glob("part-*"), key=text_of)
    assert [len(list(part.glob("part-*"))) for part in parts] == [0, 0, 8]
    assert text_of(parts[-1]) == "".join(f"the\t{w2}\t1\n" for w2 in successors)
    assert read_pair_files(spark, str(output), "n", "bigint").count() == 2000


@pytest.mark.parametrize("command", [*cli.FILE_JOBS, "named-index"])
def test_jobs_reject_invalid_arguments(
    run, text_file, output, tmp_path, capsys, command
):
    for args, expected_error in [
        ((0, text_file, output), "parts must be"),
        ((1, "", output), "non-empty"),
        ((1, tmp_path / "missing", output), "does not exist"),
        ((1, text_file, text_file), "already exists"),
    ]:
        assert run(command, *args) == 1
        assert expected_error in capsys.readouterr().err
    assert not output.exists()
    assert text_file.read_text(encoding="utf-8") == PLAIN_TEXT


@pytest.mark.parametrize("command", ["pairs", "line-index", "named-index"])
def test_failed_job_leaves_no_output_and_can_be_rerun(
    run, text_file, output, tmp_path, capsys, command
):
    # Synthetic archives, intentionally corrupt.
    for name in ("broken.gz", "unknown.xz"):
        (tmp_path / name).write_bytes(b"not an archive")
    assert run(command, 2, tmp_path / "broken.gz", output) == 1
    assert "broken.gz is not a complete" in capsys.readouterr().err
    assert run(command, 2, tmp_path / "unknown.xz", output) == 1
    assert "unknown.xz is compressed" in capsys.readouterr().err
    assert not output.exists()
    assert run(command, 2, text_file, output) == 0


def test_compressed_and_plain_input_produce_same_index(spark, run, text_file, tmp_path):
    (tmp_path / "packed.deflate").write_bytes(zlib.compress(text_file.read_bytes()))
    plain_index, compressed_index = (
        indexing.build_line_index(
            spark, 8, str(tmp_path / name), str(tmp_path / f"{name}.index")
        )
        for name in ("plain.txt", "packed.deflate")
    )
    assert collect_sorted(compressed_index.entries()) == collect_sorted(
        plain_index.entries()
    )
    assert len(list(tmp_path.glob("plain.txt.index/postings/part_no=*"))) == 8


def test_paths_resolve_using_session_hadoop_config(
    spark, run, text_file, tmp_path, capsys
):
    mount_key = "fs.viewfs.mounttable.corpus.link./data"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    assert (
        run(
            "line-index",
            2,
            "viewfs://corpus/data/plain.txt",
            "viewfs://corpus/data/out",
        )
        == 0
    )
    assert run("lookup", tmp_path / "out", "cat") == 0
    assert read_json_output(capsys)[0]["df"] == 3


@pytest.mark.parametrize("command", ["line-index", "named-index"])
def test_indexing_scans_and_tokenises_input_once(
    run, text_file, output, plans, command
):
    assert run(command, 2, text_file, output) == 0
    (scan_plan,) = [plan for plan in plans if "input_file_name" in plan]
    assert "rangepartitioning" not in scan_plan
    assert sum("regexp_extract_all" in plan for plan in plans) == 1


def test_line_index_lookup_reports_postings_and_histogram(
    spark, run, text_file, output, capsys
):
    postings_dir = output.parent / "postings"
    assert run("line-index", 3, text_file, output) == 0
    assert run("lookup", output, "cat", "--postings", postings_dir) == 0
    assert run("lookup", output, "dog") == 0
    assert read_json_output(capsys) == [
        {"term": "cat", "df": 3, "histogram": {"1": 2, "2": 1}},
        {"term": "dog", "df": 0, "histogram": {}},
    ]
    postings_text = "".join(
        part.read_text() for part in sorted(postings_dir.glob("part-*"))
    )
    assert postings_text == "1\t0\t2\n1\t23\t1\n1\t36\t1\n"
    files_df = StoredIndex(spark, str(output)).side_table("files")
    assert collect_sorted(files_df, "file_id", "path") == [(1, f"file:{text_file}")]


def test_audit_flags_changed_deleted_and_new_files(spark, tmp_path):
    schema = "file_id long, byte_offset long, line string"
    old_rows = [(1, 0, "red fox"), (2, 0, "red hen hen"), (3, 0, "gone")]
    new_rows = [(1, 0, "Fox, red!"), (2, 0, "red red hen"), (4, 0, "new"), (5, 0, "42")]
    index = indexing.index_lines(
        spark.createDataFrame(old_rows, schema), str(tmp_path / "index"), 2
    )
    assert collect_sorted(
        indexing.audit_line_index(index, spark.createDataFrame(new_rows, schema))
    ) == [
        (1, 2, 2, True),
        (2, 3, 3, False),
        (3, 0, 1, False),
        (4, 1, 0, False),
    ]


def test_lookup_rejects_missing_invalid_or_incomplete_line_index(
    spark, run, text_file, tmp_path
):
    with pytest.raises(FileNotFoundError):
        indexing.look_up_term(spark, str(tmp_path / "missing"), "cat")

    run("pairs", 1, text_file, tmp_path / "pairs")
    named_df = spark.createDataFrame(
        [("cat", "x", 1)], "term string, doc_name string, tf long"
    )
    StoredIndex.write(named_df, str(tmp_path / "named"), 1, ["doc_name"])
    (tmp_path / "unfinished").mkdir()
    run("line-index", 2, text_file, tmp_path / "damaged")
    next((tmp_path / "damaged" / "postings").glob("*/part-*")).unlink()
    for name, expected_error in [
        ("pairs", "not an index"),
        ("named", "holds postings of"),
        ("unfinished", "incomplete"),
        ("damaged", "incomplete"),
    ]:
        with pytest.raises(InvalidStoreError, match=expected_error):
            indexing.look_up_term(spark, str(tmp_path / name), "cat")


def test_named_index_counts_lines_and_resets_section_per_file(
    spark, run, tmp_path, output
):
    input_dir = tmp_path / "sections"
    input_dir.mkdir()
    (input_dir / "a.txt").write_text(SECTIONED_TEXT)
    (input_dir / "b.txt").write_text("###x\nowl\n")
    assert run("named-index", 2, input_dir, output, "--strict") == 1
    assert run("named-index", 2, input_dir, output) == 0
    assert len(list(output.glob("part-*"))) == 2
    lines = "".join(map(text_of, output.glob("part-*"))).splitlines(keepends=True)
    assert sorted(json.loads(line)["term"] for line in lines) == [
        "fox",
        "hen",
        "owl",
        "red",
    ]
    assert all(line.endswith("\n") for line in lines)
    assert collect_sorted(read_index_text(spark, str(output))) == [
        ("fox", 2, 2, 1, "10", 1),
        ("fox", 2, 2, 2, "default", 1),
        ("hen", 2, 1, 1, "9", 2),
        ("owl", 1, 1, 1, "default", 1),
        ("red", 4, 3, 1, "10", 1),
        ("red", 4, 3, 2, "9", 3),
        ("red", 4, 3, 3, "default", 1),
    ]
    assert collect_sorted(spark.read.parquet(f"{output}/_side/quarantine")) == [
        (2, 0, "###x")
    ]


def test_header_format_is_configurable(spark, run, tmp_path, output):
    (tmp_path / "notes.txt").write_text("== one\nfox\n### hen\n")
    options = ["--header-prefix", "==", "--name-start", 3]
    assert run("named-index", 1, tmp_path / "notes.txt", output, *options) == 0
    index_df = read_index_text(spark, str(output))
    assert collect_sorted(index_df, "term", "doc_name") == [
        ("fox", "one"),
        ("hen", "one"),
    ]


@pytest.fixture
def shards(tmp_path):
    tea_line = make_dump_line("Tea", "C++ &amp; Scala")
    (tmp_path / "one.dat").write_text(
        f"{tea_line}\n{make_dump_line('Island', 'Java not Scala')}\n"
    )
    # The second line is a synthetic, intentionally malformed record.
    (tmp_path / "two.dat").write_text(f"{tea_line}\ncut off\n")
    return [tmp_path / "one.dat", tmp_path / "two.dat"]


def test_shards_are_concatenated_and_malformed_lines_quarantined(
    spark, run, shards, output, capsys
):
    assert run("load-dumps", *shards, output, "--strict") == 1
    assert not output.exists()
    assert run("load-dumps", *shards, output, "--envelope", 13, 17) == 0
    assert read_json_output(capsys) == [{"no_separator": 1, "ok": 3}]
    articles_df = spark.read.parquet(f"{output}/status=ok")
    assert (
        collect_sorted(articles_df, "title", "text")[1:]
        == [("xTea", "C++ &amp; Scal")] * 2
    )
    quarantine_df = spark.read.parquet(f"{output}/status=no_separator")
    assert collect_sorted(quarantine_df, "shard", "line") == [
        (f"file:{shards[1]}", "cut off")
    ]


def test_duplicate_shard_path_is_counted_twice(run, shards, output, capsys, plans):
    assert run("rank-keywords", shards[0], *shards, output, "--keywords", "Scala") == 0
    assert read_json_output(capsys)[0]["n_articles"] == 5
    assert sum("array_distinct" in plan for plan in plans) == 1


def test_keywords_are_ranked_directly_and_via_index(spark, run, shards, output, capsys):
    keyword_args = ["--keywords", "Perl", "Java", "not", "Scala", "C"]
    assert run("rank-keywords", *shards, output, "--strict", *keyword_args) == 1
    assert run("rank-keywords", *shards, output, *keyword_args) == 0
    assert [tuple(row.values()) for row in read_json_output(capsys)] == [
        ("Scala", 3, 1, 1),
        ("not", 1, 2, 3),
        ("Java", 1, 3, 2),
        ("C", 0, 4, None),
        ("Perl", 0, 5, None),
    ]
    scala_articles_df = KeywordIndex(spark, f"{output}/index").articles_of("Scala")
    assert collect_sorted(scala_articles_df, "title") == [
        ("Island",),
        ("Tea",),
        ("Tea",),
    ]


def test_query_command_writes_result_as_parquet(spark, run, awkward_corpus, output):
    assert run("query", "count_mentions", awkward_corpus, output) == 0
    assert collect_sorted(spark.read.parquet(str(output))) == [("Java", 4)]


def test_query_artifacts_are_saved_alongside_result(
    spark, run, awkward_corpus, tmp_path
):
    for name in ("article_topic_classifier", "approx_term_counts", "assign_sections"):
        assert run("query", name, awkward_corpus, tmp_path / name) == 0
    new_session = spark.newSession()
    model = TopicClassifier.load(
        new_session, f"{tmp_path}/article_topic_classifier/_store/model"
    )
    assert (
        model.predict(read_table(new_session, awkward_corpus, "articles")).count() == 10
    )
    assert (
        new_session.read.parquet(f"{tmp_path}/article_topic_classifier").count() == 10
    )
    assert not new_session.read.parquet(
        f"{tmp_path}/approx_term_counts/_store/count-sketch"
    ).isEmpty()
    assert (
        new_session.read.parquet(
            f"{tmp_path}/assign_sections/_store/quarantine"
        ).count()
        == 2
    )


def test_table_commands(spark, run, awkward_corpus, tmp_path, capsys):
    lines_path, articles_path, edits_path = (
        get_table_path(awkward_corpus, name)
        for name in ("text_lines", "articles", "article_edits")
    )
    assert run("mentions", articles_path, "Cobol", tmp_path / "none") == 0
    assert (
        run("sort-parts", 2, articles_path, tmp_path / "sorted", "topic", "article_id")
        == 0
    )
    assert (
        run(
            "export-index",
            2,
            articles_path,
            tmp_path / "exported",
            "--id",
            "article_id",
        )
        == 0
    )
    assert (
        run(
            "apply-edits",
            tmp_path / "index",
            "march",
            edits_path,
            "--snapshot",
            articles_path,
        )
        == 0
    )
    for _ in range(2):
        assert run("add-pair-counts", tmp_path / "pairs", "march", lines_path) == 0
    assert read_json_output(capsys) == [
        {"keyword": "Cobol", "n_articles": 0},
        *[{"load": "march", "applied": applied} for applied in (True, True, False)],
    ]
    assert spark.read.parquet(str(tmp_path / "sorted")).count() == 10
    exported_df = read_index_sequence_files(spark, str(tmp_path / "exported"))
    assert collect_sorted(exported_df.filter("term = 'silver'")) == [
        ("silver", 2, 0, [(3, 1), (10, 2)])
    ]


def test_weekly_batches_are_order_independent_and_idempotent(
    spark, awkward_corpus, tmp_path
):
    lines_df = read_table(spark, awkward_corpus, "text_lines")
    in_order, out_of_order = (
        PairCountTable(spark, str(tmp_path / name)) for name in "ab"
    )
    in_order.merge_weeks(lines_df)
    out_of_order.merge_weeks(lines_df.filter(lines_df.loaded_at >= corpora.at(7 * 24)))
    out_of_order.merge_weeks(lines_df)
    mondays = ["1967-02-13", "2024-02-26", "2024-03-04", "2024-03-11", "2024-04-01"]
    assert in_order.store.applied_loads() == [f"week-{monday}" for monday in mondays]
    assert sorted(out_of_order.store.applied_loads()) == in_order.store.applied_loads()
    assert collect_sorted(out_of_order.counts()) == collect_sorted(in_order.counts())


def test_replayed_batch_with_different_rows_is_rejected(spark, tmp_path):
    tuesday_row = ("red fox", corpora.at(24))
    thursday_row = ("red hen", corpora.at(72))
    table = PairCountTable(spark, str(tmp_path))
    table.merge_weeks(spark.createDataFrame([tuesday_row], ["line", "loaded_at"]))
    for rows in ([tuesday_row, thursday_row], [thursday_row]):
        lines_df = spark.createDataFrame(rows, ["line", "loaded_at"])
        with pytest.raises(BatchConflictError, match="week-2024-03-04"):
            table.merge_weeks(lines_df)
        with pytest.raises(BatchConflictError):
            table.merge_load("week-2024-03-04", lines_df)
    assert collect_sorted(table.counts(), "w2", "n") == [("fox", 1)]


def test_compaction_drops_postings_of_superseded_versions(spark, tmp_path):
    index = editable_term_index(spark, str(tmp_path))
    schema = "edit_id long, article_id long, is_removal boolean, text string, edited_at timestamp"
    for n in range(4):
        edits = [
            (n, 1, n == 3, "red fox", corpora.at(n)),
            (n, 2, False, "hen " * n, corpora.at(n)),
        ]
        index.apply_edits(f"load-{n}", spark.createDataFrame(edits, schema))
    stored_entries = collect_sorted(index.edits.read("entries").drop("version"))
    assert stored_entries == collect_sorted(index.entries()) == [("hen", 2, 3)]


def test_audit_finds_stale_files_in_sample_corpus(spark, sample_corpus):
    assert not line_index_audit(spark, sample_corpus).filter("NOT is_current").isEmpty()


def test_applying_edits_is_idempotent(spark, awkward_corpus, tmp_path):
    index = editable_term_index(spark, str(tmp_path))
    articles_df, edits_df = (
        read_table(spark, awkward_corpus, t) for t in ("articles", "article_edits")
    )
    assert index.index_snapshot(articles_df)
    index.apply_in_loads(edits_df, 3)
    updated_entries = collect_sorted(index.entries())
    assert not index.index_snapshot(articles_df)
    assert index.apply_edits("everything-again", edits_df)
    assert collect_sorted(index.entries()) == updated_entries
    assert [
        term for term, article_id, _ in updated_entries if article_id in (1, 3)
    ] == ["newer", "scala"]


def test_segments_are_partitioned_by_day_and_merge_deterministically(
    spark, run, awkward_corpus, tmp_path
):
    daily_dir = tmp_path / "daily"
    assert (
        run(
            "daily-segments", get_table_path(awkward_corpus, "section_lines"), daily_dir
        )
        == 0
    )
    partitions = sorted(path.name for path in daily_dir.glob("segment=*"))
    assert partitions == ["segment=2024-03-04", "segment=2024-03-06"]
    first_index = segments.merge_segments(
        spark, 1, str(daily_dir), str(tmp_path / "first")
    )
    second_index = segments.merge_segments(
        spark, 2, str(daily_dir), str(tmp_path / "again")
    )
    assert collect_sorted(first_index.entries()) == collect_sorted(
        second_index.entries()
    )
