"""Test that lattice token IDs match the sentencepiece library and decode back to the text."""

import os
import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as formats

from tests.llm import support
from tests.support import corpora
from tests.support.compare import get_physical_plan, collect_sorted
from wordloom.llm import piece_codec, queries
from wordloom.llm.long_words import splice_windows
from wordloom.llm.piece_lattice import MAX_WORD_LENGTH, Lattice
from wordloom.llm.piece_model import DEFAULT_MODEL, PieceModel

FRAGMENTS = [*"aaeenst  .=-\n\r\t\0é中①\U0001f9ff1", "ing", "<s>", "<0x41>", "﻿"]


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel(str(model_file))


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


def make_edge_case_words(model, n_words):
    """Build words from concatenated pieces, repeated characters and out-of-vocabulary characters."""
    rng, pieces = random.Random(0), list(model.pieces)
    words = {"".join(rng.choices(pieces, k=rng.randint(1, 4))) for _ in range(n_words)}
    words |= {
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 20))) for _ in range(n_words)
    }
    words |= {
        f"{c * n}{suffix}" for c in " a=" for n in range(1, 70) for suffix in ("", "x")
    }
    return sorted(words)


def altered(model_file, output_dir, mutate):
    proto = formats.ModelProto.FromString(model_file.read_bytes())
    mutate(proto)
    (output_dir / "altered.model").write_bytes(proto.SerializeToString())
    return str(output_dir / "altered.model")


def load_reference_encoder(path):
    """Load a SentencePieceProcessor with the dummy whitespace prefix disabled."""
    proto = formats.ModelProto.FromString(Path(path).read_bytes())
    proto.normalizer_spec.add_dummy_prefix = False
    return SentencePieceProcessor(model_proto=proto.SerializeToString())


def make_long_words(model):
    """Build long words whose windows align on token boundaries immediately, late or never."""
    rng = random.Random(3)
    words = [
        "".join(rng.choices(alphabet, k=3000)) for alphabet in ("ACGT", "ab", "éаб中 ")
    ]
    repeat_units = *" =-aа", "ab", "the", "...!"
    words += ["x" * n + unit * 700 for unit in repeat_units for n in (0, 1, 3)]
    words += ["".join(rng.choice(" =-*") * rng.randint(1, 200) for _ in range(40))]
    return [*words, "".join(make_edge_case_words(model, 200))]


def test_spliced_windows_match_whole_word_encoding(model, model_file):
    encoder = load_reference_encoder(model_file)
    piece_lengths = list(map(len, model.surfaces))

    def count_rounds(word):
        ids_by_window, ids, n_rounds = {}, None, -1
        while ids is None:
            ids, missing_windows = splice_windows(
                word.encode(), ids_by_window, piece_lengths
            )
            ids_by_window |= {
                window.encode(): encoder.encode(window) for window in missing_windows
            }
            n_rounds += 1
        assert (
            ids == encoder.encode(word)
            and max(map(len, ids_by_window)) <= MAX_WORD_LENGTH
        )
        return n_rounds

    assert max(map(count_rounds, make_long_words(model))) < 10
    assert count_rounds("x" + "=" * 4800) == count_rounds("x" + "=" * 480_000)


def test_encodes_long_words_with_nondeterministic_partitioning(
    spark, model, library, either_join
):
    texts = [f"see {word} end" for word in make_long_words(model)] * 2
    random_key_udf = F.udf(lambda: random.randrange(5), "int").asNondeterministic()
    documents = spark.createDataFrame(enumerate(texts), ["doc_id", "text"])
    encoded_df = piece_codec.encode(
        documents.withColumn("to", random_key_udf()).repartition(5, "to"), model
    )
    assert [
        ids for _, ids in collect_sorted(encoded_df, "doc_id", "token_ids")
    ] == library.encode(texts)


def test_min_cost_path_matches_bpe_encoding(spark, model, model_file):
    words = make_edge_case_words(model, 10_000)
    segmented_df = Lattice(spark, model).segment(
        spark.createDataFrame(words, "string").toDF("word")
    )
    assert not re.search(support.PYTHON_UDF_PATTERN, get_physical_plan(segmented_df))
    assert get_physical_plan(segmented_df).count("Exchange hashpartitioning") == 1
    expected = load_reference_encoder(model_file).encode(words)
    assert dict(segmented_df.collect()) == dict(zip(words, expected))


def test_unigram_model_selects_highest_scoring_path(spark, model_file, tmp_path):
    def convert_to_unigram(proto):
        # These synthetic scores sum without rounding error and rarely tie.
        proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
        rng = random.Random(0)
        for piece in proto.pieces:
            piece.score = -rng.randrange(2**14, 2**16) / 2**12

    path = altered(model_file, tmp_path, convert_to_unigram)
    unigram_model = PieceModel(path)
    encoder = load_reference_encoder(path)
    words_df = spark.createDataFrame(
        make_edge_case_words(unigram_model, 1000), "string"
    ).toDF("word")
    for word, ids in Lattice(spark, unigram_model).segment(words_df).collect():
        assert b"".join(unigram_model.surfaces[i] for i in ids).decode() == word
        assert sum(encoder.get_score(ids)) == sum(
            encoder.get_score(encoder.encode(word))
        )


@pytest.mark.parametrize("common_words", [1, 300])
def test_encodes_documents_with_rare_words(spark, model, library, common_words):
    rng = random.Random(1)
    words = make_edge_case_words(model, 500)
    texts = ["".join(rng.choices(words, k=30)) for _ in range(200)]
    documents = spark.createDataFrame(enumerate(texts), ["doc_id", "text"]).repartition(
        5
    )
    encoded_df = piece_codec.encode(documents, model, common_words)
    assert [
        ids for _, ids in collect_sorted(encoded_df, "doc_id", "token_ids")
    ] == library.encode(texts)


def test_edge_case_rows_match_sentencepiece_and_round_trip(spark, model, library):
    texts = [None, "", " ", " a  b ", "x▁y", "ab" * 100_000, *["twice"] * 2]
    texts.append(support.prose(random.Random(2), 300_000))
    documents = spark.createDataFrame(
        [(None, text) for text in texts], "doc_id long, text string"
    )
    encoded_df = piece_codec.encode(
        support.with_extra_columns(documents, "token_ids", "rows"), model
    )
    rows = encoded_df.withColumn(
        "decoded", piece_codec.decode("token_ids", model)
    ).collect()
    assert sorted(repr(row.text) for row in rows) == sorted(map(repr, texts))
    for row in rows:
        assert row.token_ids == (None if row.text is None else library.encode(row.text))
        assert row.decoded == (row.text and row.text.replace("▁", " "))
    support.assert_extra_columns_preserved(rows)


def test_decode_handles_special_tokens_invalid_ids_and_incomplete_utf8(
    spark, model, library
):
    hello_ids = library.encode("Hello")
    lead_byte_id = model.byte_ids[b"\xe2"]
    ids = [
        [1, *hello_ids, 2],
        [None, -1, 10**6],
        [*hello_ids, lead_byte_id],
        [*hello_ids, 0],
    ]
    decoded_df = spark.createDataFrame(ids, "array<int>").select(
        piece_codec.decode("value", model)
    )
    assert [text for (text,) in decoded_df.collect()] == [
        "Hello",
        "",
        *library.decode(ids[2:]),
    ]


def test_query_encodes_sample_corpus_and_verifies_round_trip(
    spark, sample_corpus, library
):
    documents = corpora.read(sample_corpus, "documents")
    encoded = sorted((row["doc_id"], library.encode(row["text"])) for row in documents)
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in encoded]
    assert collect_sorted(queries.document_pieces(spark, sample_corpus)) == expected


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert (
        queries.document_pieces(spark, support.write_corpus(tmp_path)).collect() == []
    )


def test_rejects_model_with_normalisation(model_file, tmp_path):
    def enable_whitespace_normalisation(proto):
        proto.normalizer_spec.remove_extra_whitespaces = True

    with pytest.raises(ValueError, match="unnormalised"):
        PieceModel(altered(model_file, tmp_path, enable_whitespace_normalisation))
