"""Tests that readers reject outputs with missing, truncated or duplicated files.

Such outputs must not be read silently as partial results. All corruption here is
synthetic and intentional.
"""

import shutil

import pytest

from tests.support import corpora
from wordloom.errors import InvalidStoreError
from wordloom.operators import bigrams, postings
from wordloom.sources.index_store import StoredIndex
from wordloom.sources.index_text import read_index_text, write_index_text
from wordloom.sources.manifests import MANIFEST_FILE
from wordloom.sources.pair_files import read_pair_files, write_pair_files

N_LINES = 50
READERS = {
    "index": lambda spark, path: StoredIndex(spark, path).postings(),
    "text": read_index_text,
    "pairs": lambda spark, path: read_pair_files(spark, path, "n", "long"),
}
CORRUPTIONS = {
    "lost": lambda file: file.unlink(),
    "cut": lambda file: file.write_bytes(file.read_bytes()[:-2]),
    "doubled": lambda file: shutil.copy(file, file.with_stem(f"{file.stem}-copy")),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("results")
    rows = [(str(n), f"the {corpora.word(n)} the") for n in range(N_LINES)]
    lines_df = spark.createDataFrame(rows, "doc_name string, line string")
    postings_df = postings.compute_term_frequencies(lines_df, ["doc_name"], "line")
    StoredIndex.write(
        postings_df, f"{output_dir}/index", 2, ["doc_name"], files=spark.range(1)
    )
    write_index_text(
        postings.build_named_inverted_index(lines_df), f"{output_dir}/text", 2
    )
    write_pair_files(bigrams.pair_counts(lines_df), "n", f"{output_dir}/pairs", 2)
    return output_dir


@pytest.mark.parametrize("harm", CORRUPTIONS)
@pytest.mark.parametrize(
    "place", ["index/postings", "index/terms", "index/files", "text", "pairs"]
)
def test_corrupted_output_is_rejected_on_open(spark, results, tmp_path, place, harm):
    name = place.partition("/")[0]
    shutil.copytree(results / name, tmp_path / name)
    part_files = [file for file in (tmp_path / place).rglob("part-*") if file.is_file()]
    CORRUPTIONS[harm](max(part_files, key=lambda file: file.stat().st_size))
    with pytest.raises(InvalidStoreError, match="incomplete or altered"):
        READERS[name](spark, str(tmp_path / name))


@pytest.mark.parametrize("left_out", ["*.crc", MANIFEST_FILE])
@pytest.mark.parametrize("name", READERS)
def test_copy_is_readable_without_checksums_or_manifest(
    spark, results, tmp_path, name, left_out
):
    shutil.copytree(
        results / name, tmp_path / name, ignore=shutil.ignore_patterns(left_out)
    )
    assert READERS[name](spark, str(tmp_path / name)).count() == 2 * N_LINES
