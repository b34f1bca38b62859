"""Tests for readers and writers: byte offsets, sorted layouts, round trips and error handling."""

import bz2
import gzip
import json
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import archives, corpora
from tests.support.compare import get_physical_plan, collect_sorted
from wordloom.errors import InvalidStoreError, ListTooLongError
from wordloom.operators import postings, stripes
from wordloom.plans.lineage import materialize
from wordloom.queries.ingestion import write_sorted_partitions
from wordloom.sources import filesystem, index_text, sequence_files, tables, text_files
from wordloom.sources.file_lists import FileList, assign_file_ids
from wordloom.sources.index_store import StoredIndex
from wordloom.sources.load_store import LoadStore, Table, sum_by_key
from wordloom.sources.sorted_parts import SortedParts

MIXED_ENDINGS = "\u00e9 a\r\nb\rc\n\nd".encode()
MIXED_LINES = [(0, "\u00e9 a"), (6, "b"), (8, "c"), (10, ""), (11, "d")]


def scan(spark, path, **options):
    return collect_sorted(text_files.NumberedFiles(spark, str(path)).lines(**options))


@pytest.mark.parametrize("split_bytes", [1, 2, 5, 1000])
def test_offsets_are_independent_of_split_size(spark, tmp_path, split_bytes):
    (tmp_path / "a [1], {100%}*.txt").write_bytes(MIXED_ENDINGS)
    (tmp_path / "b.txt").write_bytes("\ufeffx\r\r\ny\n".encode())
    (tmp_path / "c.txt").write_bytes("\ufeff".encode())
    (tmp_path / "deeper").mkdir()
    (tmp_path / "deeper" / "d.txt.gz").write_bytes(gzip.compress(MIXED_ENDINGS))
    assert scan(spark, tmp_path, split_bytes=split_bytes) == [
        *[(1, *line) for line in MIXED_LINES],
        *[(2, 0, "x"), (2, 5, ""), (2, 7, "y")],
        *[(4, *line) for line in MIXED_LINES],
    ]


def test_offsets_in_compressed_files_count_decompressed_bytes(
    spark, tmp_path, no_broadcast
):
    lines = [f"{corpora.word(n * 7919)} \u00e9" for n in range(30_000)]
    data = "\r\n".join(lines).encode()
    (tmp_path / "1.bz2").write_bytes(bz2.compress(data, compresslevel=1))
    (tmp_path / "2.deflate").write_bytes(zlib.compress(data))
    df = spark.createDataFrame(lines, "string").coalesce(1)
    df.write.text(str(tmp_path / "3"), compression="snappy", lineSep="\r\n")
    offsets = list(accumulate((len(line.encode()) + 2 for line in lines), initial=0))
    expected = [
        (file_id, *line) for file_id in (1, 2, 3) for line in zip(offsets, lines)
    ]
    assert scan(spark, tmp_path, split_bytes=20_000) == expected


def test_zstd_files_yield_same_lines_as_uncompressed_files(
    spark, tmp_path, either_join
):
    bom = "\ufeff".encode()
    compress = archives.COMPRESSORS[".zst"]
    # Synthetic data: BOMs, invalid UTF-8, line endings across buffers, and a multi-batch line.
    contents = [
        MIXED_ENDINGS,
        bom,
        bom + b"\n",
        bom * 2 + b"x\r\r\n" + bom,
        b"caf\xe9\nnext\r",
    ]
    contents += [
        " a\x0b\x0c\x85\u2028b\t \n".encode(),
        b"a\r\n" * 9000,
        b"long" * 200_000 + b"\rend",
    ]
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.txt").write_bytes(content)
        (tmp_path / f"{i + 100}.zst").write_bytes(
            compress(content[:2]) + compress(content[2:])
        )
    (tmp_path / "200.zst").write_bytes(compress(b""))

    def collect_lines(path):
        return collect_sorted(
            text_files.NumberedFiles(spark, path, ids_from_names=True).lines()
        )

    all_lines = collect_lines(str(tmp_path))
    plain_lines = [line for line in all_lines if line[0] < 100]
    zstd_lines = [(file_id + 100, *rest) for file_id, *rest in plain_lines]
    assert all_lines == plain_lines + zstd_lines and plain_lines[:5] == [
        (0, *line) for line in MIXED_LINES
    ]
    assert collect_lines(f"{tmp_path}/*.zst") == zstd_lines


@pytest.mark.parametrize("suffix", [".gz", ".bz2", ".zst"])
def test_large_compressed_file_does_not_increase_uncompressed_split_size(
    spark, tmp_path, suffix
):
    (tmp_path / f"1{suffix}").write_bytes(
        archives.COMPRESSORS[suffix](archives.generate_text(30_000))
    )
    (tmp_path / "2.txt").write_bytes(archives.generate_text(3000))
    lines = text_files.NumberedFiles(spark, str(tmp_path)).lines(split_bytes=3000)
    splits = lines.select("file_id", F.spark_partition_id()).distinct()
    (_, n_compressed), (_, n_plain) = collect_sorted(splits.groupBy("file_id").count())
    assert n_compressed == 1 and n_plain > 4


def test_scan_fails_if_file_is_deleted_after_listing(spark, tmp_path):
    for name in ("1.txt", "2.txt"):
        (tmp_path / name).write_text("line")
    files = text_files.NumberedFiles(spark, str(tmp_path))
    lines = files.lines()
    assert lines.count() == 2
    (tmp_path / "2.txt").unlink()
    with pytest.raises(Exception, match="2.txt"):
        lines.collect()
    with pytest.raises(FileNotFoundError, match="only 1 of the 2 files"):
        files.lines()


def test_runtime_session_config_propagates_to_readers_and_writers(
    spark, blocks, tmp_path
):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.tenant.link./data", tmp_path.as_uri())
    session.conf.set("fs.viewfs.impl.disable.cache", "true")
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.gz").write_bytes(gzip.compress(MIXED_ENDINGS))
    assert scan(session, "viewfs://tenant/data/in") == [
        (1, *line) for line in MIXED_LINES
    ]

    export_path = "viewfs://tenant/data/export"
    session_blocks = session.createDataFrame(blocks.toArrow())
    sequence_files.write_index_sequence_files(session_blocks, export_path, 2)
    loaded = sequence_files.read_index_sequence_files(session, export_path)
    assert collect_sorted(loaded, *blocks.columns) == collect_sorted(blocks)


def test_chunked_file_is_read_as_single_file(spark, tmp_path, every_task):
    lines = spark.range(900).selectExpr(
        "7L file_id", "id * 4 byte_offset", "string(id + 100) line"
    )
    path = str(tmp_path / "files")
    text_files.write_chunked_files(lines, path)
    files = text_files.NumberedFiles(spark, path, ids_from_names=True, in_pieces=True)
    assert files.table.count() == 8
    assert collect_sorted(files.lines()) == collect_sorted(lines)


def test_offsets_count_invalid_utf8_bytes(spark, tmp_path):
    # Synthetic data with deliberately invalid UTF-8.
    (tmp_path / "latin.txt").write_bytes(b"caf\xe9\nnext\n")
    assert scan(spark, tmp_path) == [(1, 0, "caf\ufffd"), (1, 5, "next")]


def test_offset_reader_lists_recursively_and_never_drops_data_files_silently(
    spark, tmp_path
):
    root = tmp_path / "_inbox, too"
    for name in (
        "a/1.txt",
        "a/b/c/2.txt",
        "a/_temporary/3.txt",
        ".old/4.txt",
        "b/_5.txt",
    ):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(name)
    assert scan(spark, root) == [(1, 0, "a/1.txt"), (2, 0, "a/b/c/2.txt")]
    (root / "a" / "b").rename(root / "a" / "_day=1")
    with pytest.raises(ValueError, match="2.txt lies below"):
        scan(spark, root)


def test_read_lines_uses_single_scan_and_counts_repeated_paths(
    spark, tmp_path, either_join
):
    names = [
        *(f"many/{n} +%.txt" for n in range(40)),
        "few/a.txt",
        "few/b.dat",
        "few/_old/c.txt",
    ]
    for name in names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(f"{name}\n" * 2)
    baseline = text_files.read_lines(spark, [str(tmp_path / name) for name in names])
    assert collect_sorted(baseline) == sorted(
        (f"file:{tmp_path / name}", name) for name in names * 2
    )
    assert get_physical_plan(baseline).count(
        "FileScan"
    ) == 1 and "Join" not in get_physical_plan(baseline)

    overlapping_paths = [*names, names[0], "few/", "few/*.txt", "many/../few/a.txt"]
    lines = text_files.read_lines(
        spark, [f"{tmp_path}/{name}" for name in overlapping_paths]
    )
    read_counts = dict.fromkeys(names, 1) | {
        names[0]: 2,
        "few/a.txt": 4,
        "few/b.dat": 2,
    }
    assert dict(lines.groupBy("line").count().collect()) == {
        k: 2 * n for k, n in read_counts.items()
    }
    assert get_physical_plan(lines).count("FileScan") == 1


def test_read_lines_counts_equivalent_paths_and_rejects_missing_paths(spark, tmp_path):
    file = tmp_path / "a.txt"
    file.write_text("line")
    for equivalent in (
        file.as_uri(),
        f"{tmp_path}/",
        f"{tmp_path}/./a.txt",
        f"{tmp_path}/.",
    ):
        assert text_files.read_lines(spark, [str(file), equivalent]).count() == 2
    for missing in ("b.txt", "*.dat"):
        with pytest.raises(FileNotFoundError, match="does not exist"):
            text_files.read_lines(spark, [str(file), f"{tmp_path}/{missing}"])
    with pytest.raises(ValueError, match="non-empty"):
        text_files.read_lines(spark, [str(file), ""])


def test_ids_from_names_requires_unique_numeric_names(spark, tmp_path):
    (tmp_path / "7.txt").write_text("a")
    (tmp_path / "seven.txt").write_text("b")
    with pytest.raises(ValueError, match="number of its own"):
        assign_file_ids(FileList(spark, str(tmp_path)).non_empty(), ids_from_names=True)


@pytest.mark.parametrize(
    ("name", "fewest_parts"), [("medium_corpus", 8), ("awkward_corpus", 2)]
)
def test_sorted_partitions_colocate_and_order_lines_by_file(
    spark, request, name, fewest_parts
):
    corpus_dir = request.getfixturevalue(name)
    written_rows = collect_sorted(write_sorted_partitions(spark, corpus_dir))
    partitions = defaultdict(list)
    for part_no, row_no, file_id, byte_offset, _ in written_rows:
        partitions[part_no].append((file_id, byte_offset))
        assert row_no == len(partitions[part_no])
    assert set(partitions) <= set(range(8)) and len(partitions) >= fewest_parts
    assert all(keys == sorted(keys) for keys in partitions.values())
    file_ids = [
        file_id for keys in partitions.values() for file_id in {key[0] for key in keys}
    ]
    assert len(file_ids) == len(set(file_ids))
    source_rows = [
        tuple(row.values())[:3] for row in corpora.read(corpus_dir, "text_lines")
    ]
    assert sorted(repr(row[2:]) for row in written_rows) == sorted(
        map(repr, source_rows)
    )


def test_hot_key_is_written_by_multiple_tasks(spark, tmp_path, every_task):
    df = spark.range(4000).withColumn("key", F.lit("heavy"))
    stored = SortedParts.write(df, str(tmp_path / "parts"), 3, "key", ["id"])
    files = sorted((tmp_path / "parts").glob("part_no=*/part-*"))
    assert len(files) == 8 and len({file.parent for file in files}) == 1
    ids_in_file_order = [
        n for file in files for n in pq.read_table(file)["id"].to_pylist()
    ]
    assert ids_in_file_order == list(range(4000))
    assert stored.numbered("key", "pos").filter("pos = id + 1").count() == 4000


def test_duplicate_rows_are_written_by_multiple_tasks(spark, tmp_path, every_task):
    duplicates = spark.range(4000, numPartitions=8).select(F.lit("same").alias("key"))
    stored = SortedParts.write(duplicates, str(tmp_path / "parts"), 3, "key")
    assert len(stored.rows().inputFiles()) > 4
    assert collect_sorted(stored.numbered("part_no", "pos"), "pos") == [
        (n + 1,) for n in range(4000)
    ]


@pytest.fixture(scope="module")
def small_index(spark, tmp_path_factory):
    texts = [(n, f"common {corpora.word(n % 40)}") for n in range(200)]
    term_freqs = postings.compute_term_frequencies(
        spark.createDataFrame(texts, ["doc", "text"]), ["doc"]
    )
    return StoredIndex.write(
        term_freqs, str(tmp_path_factory.mktemp("index") / "index"), 4, ["doc"]
    )


def test_lookup_prunes_partitions_and_pushes_down_term_filter(small_index):
    result = small_index.lookup(["common"])
    assert result.filter("df = 200").count() == 200
    assert "EqualTo(term,common)" in get_physical_plan(result)
    assert (
        "(part_no#"
        in get_physical_plan(result).split("PartitionFilters: [")[1].split("]")[0]
    )


@pytest.mark.parametrize("pushed_terms", [0, 200])
def test_lookup_all_gives_same_result_with_pushdown_or_join(
    spark, small_index, monkeypatch, pushed_terms
):
    monkeypatch.setattr("wordloom.sources.sorted_parts.PUSHED_KEYS", pushed_terms)
    lookup_terms = [("aaab",), ("aaab",), ("common",), ("Common",), (None,)]
    result = small_index.lookup_all(spark.createDataFrame(lookup_terms, "term string"))
    assert collect_sorted(result.groupBy("term", "df").count()) == [
        ("aaab", 5, 5),
        ("common", 200, 200),
    ]


def test_text_export_writes_one_line_per_term_across_blocks(
    spark, tmp_path, every_task
):
    names = ["", "10", "9", 'a,\t"b"\n', "\u2028", "\U0001f41f"]
    lines = [(name, "fox hen hen") for name in names] + [("9", "hen owl")]
    named_lines = spark.createDataFrame(lines, "doc_name string, line string")
    blocks = postings.build_named_inverted_index(named_lines, block_size=2)
    path = tmp_path / "export"
    index_text.write_index_text(blocks, str(path), 1)

    chunks = [file.read_bytes() for file in sorted(path.glob("part-00000/part-*"))]
    assert sum(b'"hen"' in chunk for chunk in chunks) == 3
    exported = [line.rstrip().split(b"\t") for line in b"".join(chunks).splitlines()]
    terms = [[json.loads(block)["term"] for block in line] for line in exported]
    assert terms == [["fox"] * 3, ["hen"] * 3, ["owl"]]
    hen_postings = (
        index_text.read_index_text(spark, str(path)).filter("term = 'hen'").drop("term")
    )
    assert collect_sorted(hen_postings) == [
        (7, 6, i, name, 2 + (name == "9")) for i, name in enumerate(names, 1)
    ]


@pytest.fixture(scope="module")
def blocks(spark):
    texts = [(doc, "a b b") for doc in (-(2**63), 9, 10, 2**63 - 1, 0)] + [(1, "a")]
    documents = spark.createDataFrame(texts, "doc long, text string")
    return materialize(postings.build_inverted_index(documents, ["doc"], block_size=2))


@pytest.mark.parametrize("codec", [None, "Snappy", "Deflate", "BZip2"])
def test_sequence_files_round_trip_blocks_and_64_bit_ids(
    spark, blocks, tmp_path, codec
):
    path = tmp_path / "export"
    sequence_files.write_index_sequence_files(
        blocks, str(path), 3, codec and codec.lower()
    )
    parts = [part.read_bytes() for part in path.glob("part-*")]
    assert [part[:3] for part in parts] == [b"SEQ"] * 3
    assert parts[0].count(b"hadoop.io.Text") == 2
    assert (f"{codec}Codec".encode() in parts[0]) == bool(codec)
    loaded = sequence_files.read_index_sequence_files(spark, str(path))
    assert collect_sorted(loaded, *blocks.columns) == collect_sorted(blocks)
    partitions = (
        spark.sparkContext.sequenceFile(str(path), minSplits=1).glom().collect()
    )
    assert all(records == sorted(records) for records in partitions)
    assert any(("b", "5\t1\t9:2 10:2") in records for records in partitions)


def test_sequence_file_io_does_not_use_python_workers(
    spark, blocks, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        spark.sparkContext, "pythonExec", str(tmp_path / "no-such-python")
    )
    sequence_files.write_index_sequence_files(blocks, str(tmp_path / "export"), 2)
    assert (
        sequence_files.read_index_sequence_files(
            spark, str(tmp_path / "export")
        ).count()
        == 6
    )
    with pytest.raises(Exception, match="no-such-python"):
        blocks.rdd.map(tuple).count()


def test_export_with_truncated_or_missing_part_file_is_rejected(
    spark, blocks, tmp_path
):
    path = tmp_path / "export"
    with pytest.raises(ValueError, match="no codec"):
        sequence_files.write_index_sequence_files(blocks, str(path), 2, "unheard-of")
    sequence_files.write_index_sequence_files(blocks, str(path), 2)
    part = next(path.glob("part-*"))
    for corrupt_export in (
        lambda: part.write_bytes(part.read_bytes()[:-1]),
        part.unlink,
    ):
        corrupt_export()
        with pytest.raises(InvalidStoreError, match="incomplete"):
            sequence_files.read_index_sequence_files(spark, str(path))


def test_posting_list_is_complete_or_raises_when_too_long(blocks):
    posting_lists = {
        row.term: row.postings
        for row in postings.assemble_posting_lists(blocks, longest=6).collect()
    }
    assert [doc for doc, _ in posting_lists["a"]] == [-(2**63), 0, 1, 9, 10, 2**63 - 1]
    with pytest.raises(
        ListTooLongError, match="'a' has 6 entries.*read_index_sequence_files"
    ):
        postings.assemble_posting_lists(blocks, longest=5)


def test_merged_stripe_is_complete_or_raises_when_too_long(spark):
    rows = [("the", [(w2, 1), (None, 1)]) for w2 in "abcabcabc"] + [("end", None)]
    batches = spark.createDataFrame(
        rows, "w1 string, stripe array<struct<w2 string, n long>>"
    )
    merged = collect_sorted(stripes.merge_stripes(batches, longest=3))
    assert merged == [("end", []), ("the", [("a", 3), ("b", 3), ("c", 3)])]
    with pytest.raises(ListTooLongError, match="'the' has 3 entries.*flatten_stripes"):
        stripes.merge_stripes(batches, longest=2)


@pytest.mark.parametrize(("rows_per_group", "is_dealt_out"), [(1000, True), (1, False)])
def test_table_is_repartitioned_only_with_few_row_groups(
    spark, tmp_path, monkeypatch, rows_per_group, is_dealt_out
):
    monkeypatch.setattr(tables, "SPREAD_FROM_BYTES", 0)
    corpus_dir = tmp_path / "with a blank"
    corpus_dir.mkdir()
    lines = pa.table({"line": ["text"] * 1000})
    pq.write_table(
        lines, corpus_dir / "text_lines.parquet", row_group_size=rows_per_group
    )
    df = tables.read_text_table(spark, str(corpus_dir), "text_lines")
    has_multiple_cores = spark.sparkContext.defaultParallelism > 1
    assert ("Exchange" in get_physical_plan(df)) == (
        is_dealt_out and has_multiple_cores
    )


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    with pytest.raises(ZeroDivisionError), filesystem.publishing(
        spark, f"{tmp_path}/out"
    ) as staging_dir:
        filesystem.write_small_file(spark, f"{staging_dir}/half", "done")
        raise ZeroDivisionError
    assert list(tmp_path.iterdir()) == []


@pytest.fixture
def store(spark, tmp_path):
    table_specs = {
        "sums": Table("key long, n long", merge=sum_by_key(["key"], "n")),
        "latest": Table("n long", replaced=True),
    }
    return LoadStore(spark, str(tmp_path), table_specs)


def make_batch_builder(spark, value):
    df = spark.range(value, value + 1, numPartitions=1).selectExpr(
        "0L AS key", "id AS n"
    )
    return lambda: {"sums": df, "latest": df}


def test_loads_are_idempotent_across_compaction_levels(spark, store):
    for n in range(1, 19):
        assert store.apply(f"load-{n}", make_batch_builder(spark, n))
        assert not store.apply("load-1", make_batch_builder(spark, 1000))
        assert collect_sorted(store.read("sums")) == [(0, n * (n + 1) // 2)]
    assert collect_sorted(store.read("latest")) == [(18,)]
    active_dirs = {
        Path(file).parent.parent.name for file in store.read("sums").inputFiles()
    }
    assert sorted(name.rpartition("-")[2] for name in active_dirs) == ["16", "17", "18"]
    assert (
        len({Path(path).parent.name for path in store.superseded_paths()} - active_dirs)
        == 15
    )


def test_compaction_respects_max_merge_size(spark, store, monkeypatch):
    monkeypatch.setattr("wordloom.sources.load_store.FAN_IN", 2)
    monkeypatch.setattr("wordloom.sources.load_store.LARGEST_MERGE", 2)
    for n in range(1, 6):
        store.apply(f"load-{n}", make_batch_builder(spark, n))
    assert collect_sorted(store.read("sums")) == [(0, 15)]
    assert len(store.read("sums").inputFiles()) == 3


def test_partially_failed_load_is_not_committed_and_can_be_retried(spark, store):
    store.apply("first", make_batch_builder(spark, 1))
    failing_df = spark.range(1).select(F.raise_error("lost").cast("long").alias("n"))
    with pytest.raises(Exception, match="lost"):
        store.apply(
            "second", lambda: {**make_batch_builder(spark, 2)(), "latest": failing_df}
        )
    assert (store.applied_loads(), collect_sorted(store.read("sums"))) == (
        ["first"],
        [(0, 1)],
    )
    store.apply("second", make_batch_builder(spark, 2))
    assert collect_sorted(store.read("sums")) == [(0, 3)]


def test_store_rejects_invalid_load_names_and_sequence_gaps(spark, store, tmp_path):
    with pytest.raises(ValueError, match="name"):
        store.apply("../elsewhere", make_batch_builder(spark, 1))
    (tmp_path / "load=0000000002_second").mkdir()
    with pytest.raises(InvalidStoreError):
        store.read("sums")
