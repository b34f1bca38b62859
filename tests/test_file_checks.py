"""Tests that corrupt compressed files are detected and never silently read as truncated data.

All corruption here is synthetic and introduced deliberately for the tests.
"""

import io
import json
import os
import tracemalloc

import pytest

from tests.support.archives import CORRUPTIONS, COMPRESSORS, generate_text
from tests.support.compare import get_physical_plan, collect_sorted
from wordloom import cli
from wordloom.errors import CorruptFileError
from wordloom.jobs.deliveries import verify_files
from wordloom.sources import compression, file_checks, stored_bytes
from wordloom.sources.file_lists import FileList
from wordloom.sources.text_files import NumberedFiles, read_lines

SIZE_READERS = compression.get_size_readers(lambda codec: 2**18)
N_LINES = 30_000
TEXT = generate_text(N_LINES)


def measure_size(suffix, data):
    return SIZE_READERS[suffix](io.BufferedReader(io.BytesIO(data)))


def findings(report):
    return {
        row.path.rpartition("/")[2]: (row.status, row.n_bytes)
        for row in report.collect()
    }


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    """Create one directory of valid files and one directory per corruption type."""
    root = tmp_path_factory.mktemp("delivery")
    compressed = {suffix: compress(TEXT) for suffix, compress in COMPRESSORS.items()}
    for name, corrupt in {"sound": lambda text, data: data, **CORRUPTIONS}.items():
        (root / name).mkdir()
        for suffix, data in compressed.items():
            (root / name / f"{name} +%20{suffix}").write_bytes(corrupt(TEXT, data))
    return root


@pytest.mark.parametrize("suffix", COMPRESSORS)
def test_detects_truncation_at_any_offset(suffix):
    text = generate_text(40)
    compressed = COMPRESSORS[suffix](text)
    assert measure_size(suffix, compressed) == len(text)
    assert measure_size(suffix, compressed + compressed) == 2 * len(text)
    assert measure_size(suffix, COMPRESSORS[suffix](b"")) == 0
    for length in [
        *range(1, len(compressed)),
        *range(len(compressed) + 1, 2 * len(compressed)),
    ]:
        with pytest.raises(compression.DECOMPRESSION_ERRORS):
            measure_size(suffix, (compressed + compressed)[:length])


@pytest.mark.parametrize("suffix", [".gz", ".bz2", ".deflate"])
def test_checksum_detects_bit_flip(suffix):
    compressed = bytearray(COMPRESSORS[suffix](TEXT))
    compressed[len(compressed) // 2] ^= 1
    with pytest.raises(compression.DECOMPRESSION_ERRORS):
        measure_size(suffix, bytes(compressed))


def test_rejects_blocks_after_empty_terminator_block():
    compressed = COMPRESSORS[".snappy"](b"text")
    terminator = bytes(4)
    assert measure_size(".snappy", compressed + terminator) == 4
    with pytest.raises(ValueError, match="empty block"):
        measure_size(".snappy", terminator + compressed)


@pytest.mark.parametrize("suffix", [".gz", ".bz2", ".zst"])
def test_highly_compressed_file_is_read_in_bounded_memory(suffix):
    compressed = COMPRESSORS[suffix](bytes(2**26))
    tracemalloc.start()
    n_bytes, (_, peak) = (
        measure_size(suffix, compressed),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert n_bytes == 2**26 and peak < 2**23


@pytest.fixture
def small_splits(spark):
    """Lower the partition and Arrow batch size limits so that every file exceeds both."""
    config_keys = [
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.execution.arrow.maxBytesPerBatch",
    ]
    for key in config_keys:
        spark.conf.set(key, 20_000)
    yield
    for key in config_keys:
        spark.conf.unset(key)


def test_verifies_each_file_independently(spark, delivery, tmp_path, small_splits):
    report = verify_files(spark, str(delivery), str(tmp_path / "report"))
    assert findings(report) == {
        f"{name} +%20{suffix}": (
            ("ok", len(TEXT)) if name == "sound" else ("damaged", None)
        )
        for name in ["sound", *CORRUPTIONS]
        for suffix in COMPRESSORS
    }
    assert all((row.status == "ok") == (row.reason is None) for row in report.collect())
    assert all(row.path.endswith(f".{row.format}") for row in report.collect())


def test_empty_plain_unknown_and_zeroed_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_bytes, "LONGEST_RECORD", 10_000)
    expected = {
        "empty": (b"", "ok", 0),
        "marked.txt": ("\ufeffa\n".encode(), "ok", 5),
        "empty.snappy": (b"", "ok", 0),
        "nothing.gz": (COMPRESSORS[".gz"](b""), "ok", 0),
        "empty.gz": (b"", "damaged", None),
        "empty.bz2": (b"", "damaged", None),
        "zeroed.snappy": (bytes(20_000), "damaged", None),
        "unknown.xz": (b"text", "damaged", None),
        "LOUD.GZ": (COMPRESSORS[".gz"](b"text"), "damaged", None),
    }
    for name, (data, *_) in {**expected, "_hidden.gz": (b"text",)}.items():
        (tmp_path / name).write_bytes(data)
    report = file_checks.check_files(FileList(spark, str(tmp_path)))
    assert findings(report) == {
        name: tuple(rest) for name, (_, *rest) in expected.items()
    }


def test_spark_output_is_valid_on_session_configured_file_system(spark, tmp_path):
    lines = spark.range(100_000, 200_000, numPartitions=1).selectExpr("string(id)")
    for codec in ("gzip", "bzip2", "deflate", "snappy", "lz4"):
        lines.write.text(f"{tmp_path}/in/{codec}", compression=codec)
        lines.limit(0).write.text(f"{tmp_path}/in/no-{codec}", compression=codec)
    mount_key = "fs.viewfs.mounttable.delivered.link./data"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    report = verify_files(
        spark, "viewfs://delivered/data/in", "viewfs://delivered/data/report"
    )
    assert (
        collect_sorted(report, "status", "n_bytes")
        == [("ok", 0)] * 5 + [("ok", 700_000)] * 5
    )


def test_strict_mode_lists_corrupt_files_and_writes_no_report(
    spark, delivery, tmp_path, capsys
):
    arguments = [
        "verify",
        f"{delivery}/*/*.gz",
        f"{delivery}/halved",
        str(tmp_path / "report"),
    ]
    assert cli.main([*arguments, "--strict"]) == 1
    stderr = capsys.readouterr().err
    assert "halved +%20.snappy is not a complete" in stderr and "sound" not in stderr
    assert list(tmp_path.iterdir()) == []
    assert cli.main(arguments) == 0
    assert json.loads(capsys.readouterr().out) == {"damaged": 12, "ok": 1}
    with pytest.raises(CorruptFileError, match="and 22 more"):
        read_lines(spark, str(delivery))


@pytest.mark.parametrize(
    "command",
    [
        *(f"{job} 2" for job in cli.FILE_JOBS if job != "merge-segments"),
        *("named-index 2", "load-dumps", "rank-keywords"),
    ],
)
def test_jobs_reject_truncated_and_mislabelled_files(
    spark, delivery, tmp_path, capsys, command
):
    input_glob = f"{delivery}/{{sound,halved,not-compressed}}"
    assert cli.main([*command.split(), input_glob, str(tmp_path / "output")]) == 1
    stderr = capsys.readouterr().err
    for name in ("sound", "halved", "not-compressed"):
        reported = {f"{name} +%20{suffix} is" in stderr for suffix in COMPRESSORS}
        assert reported == {name != "sound"}
    assert list(tmp_path.iterdir()) == []


def test_both_readers_return_all_lines_of_valid_files(spark, delivery):
    assert read_lines(spark, f"{delivery}/sound").count() == len(COMPRESSORS) * N_LINES
    counts = (
        NumberedFiles(spark, f"{delivery}/sound")
        .lines()
        .groupBy("byte_offset", "line")
        .count()
    )
    assert collect_sorted(counts, "count") == [(len(COMPRESSORS),)] * N_LINES


def test_verification_does_not_scan_uncompressed_files(spark, tmp_path, plans):
    (tmp_path / "plain.txt").write_text("text")
    lines = read_lines(spark, str(tmp_path))
    assert not any("FileScan" in plan for plan in plans)
    assert "Arrow" not in get_physical_plan(lines)


def test_saved_report_is_reused_until_file_changes(spark, tmp_path, plans, request):
    file = tmp_path / "a.gz"
    compressed = COMPRESSORS[".gz"](b"text")
    file.write_bytes(compressed)
    verify_files(spark, str(file), str(tmp_path / "report"))
    spark.conf.set(file_checks.VERIFIED_FILES_KEY, str(tmp_path / "report"))
    request.addfinalizer(lambda: spark.conf.unset(file_checks.VERIFIED_FILES_KEY))
    plans.clear()
    assert read_lines(spark, str(file)).count() == 1
    assert not any("Arrow" in plan for plan in plans)
    file.write_bytes(compressed[::-1])
    os.utime(file, (0, 1))
    with pytest.raises(CorruptFileError, match="a.gz"):
        read_lines(spark, str(file))


def test_incremental_verification_reads_only_new_modified_or_corrupt_files(
    spark, tmp_path
):
    inbox = tmp_path / "inbox"
    first_report = str(tmp_path / "first")
    second_report = str(tmp_path / "second")
    inbox.mkdir()
    compressed = COMPRESSORS[".gz"](b"text")

    def deliver(mtime, **contents):
        for name, data in contents.items():
            (inbox / f"{name}.gz").write_bytes(data)
            os.utime(inbox / f"{name}.gz", (mtime, mtime))

    deliver(1000, old=compressed, replaced=compressed, withdrawn=compressed)
    deliver(2000, cut=compressed[:-1], between=compressed)
    verify_files(spark, str(inbox), first_report)
    (inbox / "withdrawn.gz").unlink()
    deliver(3000.5, new=compressed * 2, replaced=compressed[::-1], empty=b"")
    # An invalid CRC sidecar file makes any task that reads old.gz fail.
    (inbox / ".old.gz.crc").write_bytes(b"crc\0" + (512).to_bytes(4) + bytes(4))
    assert cli.main(["verify", str(inbox), second_report, "--since", first_report]) == 0
    assert findings(spark.read.parquet(second_report)) == {
        **dict.fromkeys(["old.gz", "between.gz"], ("ok", 4)),
        **dict.fromkeys(["cut.gz", "replaced.gz", "empty.gz"], ("damaged", None)),
        "new.gz": ("ok", 8),
    }
    with pytest.raises(Exception, match="old.gz"):
        verify_files(spark, str(inbox), str(tmp_path / "in-full"))
