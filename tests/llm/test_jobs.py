"""End-to-end tests for the single-table jobs, from CLI arguments to output rows."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm import support
from tests.llm.test_importance import reference_resample
from tests.llm.test_jaccard_join import edited, reference_components
from tests.llm.test_vector_codes import make_skewed_embeddings, reference_codes
from tests.support import corpora
from wordloom.llm.__main__ import main
from wordloom.sources.tables import get_table_path


def read_sorted_rows(path, *columns):
    rows = pq.read_table(path).to_pylist()
    return sorted(tuple(row[name] for name in columns) for row in rows)


def test_draw_writes_intact_documents_and_reuses_model_for_later_batch(spark, tmp_path):
    rng = random.Random(0)
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "second"
    documents = list(
        enumerate([None, "", *(support.prose(rng, 30) for _ in range(60))])
    )
    target_text = support.prose(rng, 500)
    rows = [(*document, "en") for document in documents]
    corpus_dir = support.write_corpus(
        tmp_path, documents=rows, benchmark=[(1, target_text)]
    )
    input_path = get_table_path(corpus_dir, "documents")
    target_path = get_table_path(corpus_dir, "benchmark")
    assert (
        main(
            [
                "draw",
                input_path,
                str(first_dir),
                "--target",
                target_path,
                "--percent",
                "25",
            ]
        )
        == 0
    )
    expected = sorted(reference_resample(documents, [target_text], percent=25))
    sampled = [(*rows[doc_id], rank) for doc_id, *_, rank in expected if rank]
    assert (
        read_sorted_rows(first_dir / "documents", "doc_id", "text", "lang", "draw_rank")
        == sampled
    )

    support.write_corpus(tmp_path, documents=rows[:9])
    assert main(["draw", input_path, str(second_dir), "--like", str(first_dir)]) == 0
    scores = read_sorted_rows(
        second_dir / "scores", "doc_id", "n_features", "weight", "score"
    )
    assert scores == [row[:4] for row in expected[:9]]


def test_drop_overlaps_writes_deduplicated_documents_and_components(spark, tmp_path):
    rng = random.Random(0)
    output_dir = tmp_path / "output"
    originals = [support.prose(rng, 80).split() for _ in range(4)]
    texts = [
        " ".join(edited(rng, words, n)) for words in originals for n in (0, 0, 3, 40)
    ]
    documents = list(enumerate([None, "", *texts]))
    input_path = get_table_path(
        support.write_corpus(tmp_path, documents=documents), "documents"
    )
    assert (
        main(
            [
                "drop-overlaps",
                input_path,
                str(output_dir),
                "--shingle-words=3",
                "--percent=70",
            ]
        )
        == 0
    )
    expected = reference_components(documents, length=3, percent=70)
    assert (
        read_sorted_rows(
            output_dir / "components", "doc_id", "n_shingles", "component_id"
        )
        == expected
    )
    deduped = [
        documents[doc_id]
        for doc_id, _, component_id in expected
        if doc_id == component_id
    ]
    assert (
        read_sorted_rows(output_dir / "documents", "doc_id", "text") == deduped
        and len(deduped) == 10
    )


def test_vector_jobs_compress_reuse_codebook_and_restore(spark, tmp_path):
    first_dir, second_dir, restored_dir = (
        tmp_path / name for name in ("first", "second", "restored")
    )
    rows = make_skewed_embeddings(200)
    corpus_dir = support.write_corpus(tmp_path, embeddings=rows)
    input_path = get_table_path(corpus_dir, "embeddings")
    reference_rows = reference_codes(corpora.read(corpus_dir, "embeddings"))
    expected = [
        (vec_id, bytes.fromhex(code), error)
        for vec_id, code, error, *_ in reference_rows
    ]
    assert main(["compress-vectors", input_path, str(first_dir)]) == 0
    assert read_sorted_rows(first_dir / "codes", "vec_id", "code", "error") == expected

    second_batch = {vec_id: vector for vec_id, vector, _ in rows[:20]}
    support.write_corpus(tmp_path, embeddings=list(second_batch.items()))
    assert (
        main(
            ["compress-vectors", input_path, str(second_dir), "--like", str(first_dir)]
        )
        == 0
    )
    codes = read_sorted_rows(second_dir / "codes", "vec_id", "code", "error")
    assert codes == [row for row in expected if row[0] in second_batch]

    assert main(["restore-vectors", str(second_dir), str(restored_dir)]) == 0
    pairs = [
        (second_batch[vec_id], actual)
        for vec_id, actual in read_sorted_rows(restored_dir, "vec_id", "embedding")
    ]
    residuals = np.diff(np.floor(256 * np.array(pairs)), axis=1)
    assert np.square(residuals).sum(axis=(1, 2)).tolist() == [
        error for *_, error in codes
    ]
    next(second_dir.glob("codes/part-*")).unlink()
    assert main(["restore-vectors", str(second_dir), str(tmp_path / "again")]) == 1


@pytest.mark.parametrize(
    ("job", "name", "complaint"),
    [
        ("draw", "documents", "either `target` or `like`"),
        ("drop-overlaps", "labels", "no column text"),
        ("drop-overlaps --percent 0", "documents", "from 1 to 100"),
        ("compress-vectors --n-entries 257", "embeddings", "at most 256"),
        ("compress-vectors", "unheard-of", "does not exist"),
    ],
)
def test_invalid_job_fails_without_writing_output(
    spark, tmp_path, capsys, job, name, complaint
):
    input_path = get_table_path(support.write_corpus(tmp_path), name)
    paths_before = set(tmp_path.iterdir())
    assert main([*job.split(), input_path, str(tmp_path / "output")]) == 1
    assert (
        complaint in capsys.readouterr().err and set(tmp_path.iterdir()) == paths_before
    )
