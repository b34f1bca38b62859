"""Tests that long posting lists and stripes stay complete when split into blocks across tasks."""

import json
import re
from collections import Counter

import pytest

from tests.support.compare import collect_sorted
from wordloom import cli
from wordloom.errors import InvalidStoreError
from wordloom.jobs import indexing
from wordloom.operators import postings, stripes
from wordloom.sources import sequence_files
from wordloom.sources.hadoop_records import read_sequence_files, save_as_sequence_files
from wordloom.sources.sorted_parts import SortedParts

STRIPE_SCHEMA = "w1 string, stripe array<struct<w2 string, n long>>"
BLOCK_SCHEMA = (
    "term string, df long, block_no long, postings array<struct<doc long, tf long>>"
)
# Synthetic records that mimic an export from an external job.
RECORDS = [
    ("fox", "5\t0\t-9223372036854775808:1 9:2"),
    ("fox", "5\t1\t10:1 11:1"),
    ("fox", "5\t2\t9223372036854775807:2"),
    ("hen", "1\t0\t9:7"),
]


def export(spark, records, path):
    save_as_sequence_files(
        spark.createDataFrame(records, "key string, value string"), str(path)
    )
    return str(path)


def test_imported_index_supports_lookups(spark, tmp_path, capsys):
    export_path = export(spark, RECORDS, tmp_path / "export, too")
    index_path = str(tmp_path / "index")
    assert cli.main(["import-index", "2", export_path, index_path]) == 0
    assert (
        cli.main(
            [
                "lookup",
                index_path,
                "fox",
                "--documents",
                "--postings",
                f"{tmp_path}/fox",
            ]
        )
        == 0
    )
    report = json.loads(capsys.readouterr().out)
    assert report == {"term": "fox", "df": 5, "histogram": {"1": 3, "2": 2}}
    postings_text = "".join(
        file.read_text() for file in sorted(tmp_path.glob("fox/part-*"))
    )
    assert list(map(int, postings_text.split()[::2])) == [
        -(2**63),
        9,
        10,
        11,
        2**63 - 1,
    ]
    assert cli.main(["lookup", index_path, "fox"]) == 1


def test_import_detects_missing_block_without_manifest(spark, tmp_path):
    export_path = export(spark, RECORDS[1:], tmp_path / "export")
    with pytest.raises(InvalidStoreError, match="'fox'.* 3 postings for a df of 5"):
        indexing.import_document_index(spark, 2, export_path, str(tmp_path / "index"))
    assert [path.name for path in tmp_path.iterdir()] == ["export"]


def test_lookup_on_external_export_fails_only_for_incomplete_posting_list(
    spark, tmp_path, capsys
):
    export_path = export(spark, RECORDS[1:], tmp_path / "export")
    assert cli.main(["lookup", export_path, "hen", "--exported"]) == 0
    assert json.loads(capsys.readouterr().out) == {
        "term": "hen",
        "df": 1,
        "histogram": {"7": 1},
    }
    assert cli.main(["lookup", export_path, "fox", "--exported"]) == 1
    assert "3 postings for a df of 5" in capsys.readouterr().err


@pytest.fixture(scope="module")
def many_parts(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("parts") / "export, too")
    docs_df = spark.range(30).selectExpr(
        "id AS doc", "if(id = 7, 'fox hen hen', 'fox owl') AS text"
    )
    blocks_df = postings.build_inverted_index(docs_df, ["doc"], block_size=4)
    sequence_files.write_index_sequence_files(blocks_df, path, 24)
    return path


@pytest.mark.parametrize(
    ("terms", "most_parts"),
    [(["hen"], 1), ([], 1), (["fox", "hen", "fox", "Owl", None], 10)],
)
def test_lookup_prunes_partitions_without_matching_blocks(
    spark, many_parts, monkeypatch, no_broadcast, terms, most_parts
):
    opened_parts = []

    def spy_read_sequence_files(session, pattern):
        opened_parts.extend(re.search(r"/part-\{(.+)\}$", pattern)[1].split(","))
        return read_sequence_files(session, pattern)

    monkeypatch.setattr(sequence_files, "read_sequence_files", spy_read_sequence_files)
    terms_df = spark.createDataFrame([(term,) for term in terms], "term string")
    expected_postings = [*(("fox", 30, doc, 1) for doc in range(30)), ("hen", 1, 7, 2)]
    result_df = indexing.look_up_exported(terms_df, many_parts)
    assert collect_sorted(result_df) == [
        row for row in expected_postings if row[0] in terms
    ]
    assert len(opened_parts) == len(set(opened_parts)) <= most_parts


@pytest.mark.parametrize(
    "numbers",
    [
        pytest.param([(3, 0), (3, 1)], id="last lost"),
        pytest.param([(3, 0), (3, 2), (3, 2)], id="one in place of another"),
        pytest.param([(2, 0), (9, 1)], id="two exports"),
        pytest.param([(None, 0)], id="no df"),
    ],
)
def test_incomplete_or_inconsistent_posting_list_is_rejected(spark, numbers):
    rows = [("fox", df, block_no, [(block_no, 1)]) for df, block_no in numbers]
    with pytest.raises(InvalidStoreError, match="'fox'"):
        postings.assemble_posting_lists(
            spark.createDataFrame([("ant", 1, 0, [(1, 1)]), *rows], BLOCK_SCHEMA)
        )


def test_blocks_match_summed_stripes_and_can_be_merged_incrementally(spark, every_task):
    long_stripes = [
        ("the", [(f"{n * k % 97:02}", n) for n in range(60)] + [(None, 1)])
        for k in (1, 2, 3)
    ]
    edge_cases = [
        ("end", None),
        ("end", [None]),
        (None, [("a", None), ("a", 2**40)]),
        ("", [("", None)]),
    ]
    sums = Counter()
    for _, stripe in long_stripes:
        sums.update(dict(stripe[:-1]))
    entries = sorted(sums.items())
    expected = [(None, 0, 1, [("a", 2**40)]), ("", 0, 1, [("", 0)]), ("end", 0, 0, [])]
    expected += [
        ("the", n // 7, len(sums), entries[n : n + 7]) for n in range(0, len(sums), 7)
    ]

    partial_df = stripes.merge_in_blocks(
        spark.createDataFrame(long_stripes[:2] + edge_cases, STRIPE_SCHEMA),
        block_size=5,
    )
    combined_df = partial_df.select("w1", "stripe").union(
        spark.createDataFrame(long_stripes[2:], STRIPE_SCHEMA)
    )
    assert (
        collect_sorted(stripes.merge_in_blocks(combined_df, block_size=7)) == expected
    )


def test_empty_input_produces_no_blocks(spark):
    assert stripes.merge_in_blocks(spark.createDataFrame([], STRIPE_SCHEMA)).isEmpty()


def test_batch_merges_into_stored_sums_only_for_same_value_field(
    spark, tmp_path, capsys
):
    schema = "w1 string, stripe array<struct<weight double, w2 string, n long>>"
    long_stripe = [(0.5, f"{n:04}", n) for n in range(1500)]
    batch_path, first_path, second_path = (
        str(tmp_path / name) for name in ("delivery", "first", "second")
    )
    spark.createDataFrame(
        [("the", [*long_stripe, None]), ("end", None)], schema
    ).write.parquet(batch_path)
    assert cli.main(["merge-stripes", "2", batch_path, first_path]) == 0
    args = ["merge-stripes", "3", batch_path, second_path, "--onto", first_path]
    assert cli.main([*args, "--value", "weight"]) == 1
    assert (
        "first holds no rows (w1, stripe) with entries (w2, weight)"
        in capsys.readouterr().err
    )
    assert cli.main(args) == 0
    sums = [(w2, 2 * n) for _, w2, n in long_stripe]
    store = SortedParts(spark, second_path)
    expected_blocks = [("the", 0, 1500, sums[:1024]), ("the", 1, 1500, sums[1024:])]
    assert collect_sorted(store.rows_for(["the"])) == expected_blocks
    assert collect_sorted(store.rows()) == [("end", 0, 0, []), *expected_blocks]
