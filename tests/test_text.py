"""Example-based and property-based tests for tokenization, bigrams and stripes."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import plain
from tests.support.compare import get_physical_plan, collect_sorted
from wordloom.functions import text
from wordloom.operators import bigrams, postings, search, stripes
from wordloom.sources.tables import read_table

EXAMPLE_LINES = [
    "The cat, the CAT sat.",
    "",
    "cat",
    "42 -- !!",
    "Caf\u00e9: the cat",
    "sat the",
]
TEXT_LISTS_STRATEGY = st.lists(
    st.none() | st.text("abAB \t\r\n'2\u00e9\u0130\u212a\u2028\x85"), min_size=1
)


def make_lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "doc long, line string")


def runs_of(line):
    return text.group_repeated_words(text.words(line))


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(texts=TEXT_LISTS_STRATEGY)
def test_text_functions_match_python_reference(spark, texts):
    tokenizers = [text.words, text.pieces, text.lines_of, runs_of, text.term_positions]
    results = (
        make_lines_df(spark, texts)
        .select("line", *[tokenize("line") for tokenize in tokenizers])
        .collect()
    )
    for source, words, raw_tokens, lines, runs, positions in results:
        assert words == plain.words(source)
        assert raw_tokens == re.findall("[^ ]+", source or "")
        assert lines == [line.decode() for line in (source or "").encode().splitlines()]
        assert runs == [f"{word} " * n for word, n in sorted(Counter(words).items())]
        occurrences = sorted(
            (pos, entry.term) for entry in positions for pos in entry.positions
        )
        assert occurrences == list(enumerate(words, 1))


def test_digits_apostrophes_and_accents_separate_words(spark):
    words = (
        make_lines_df(spark, ["Don't caf\u00e9 x2y"])
        .select(text.words("line"))
        .first()[0]
    )
    assert words == ["don", "t", "caf", "x", "y"]


def test_tokenization_is_independent_of_jvm_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    rows = [(1, 0, "SILVER caf\u00e9"), (1, 1, "\u0130x \u212a")]
    lines = spark.createDataFrame(rows, "file_id long, byte_offset long, line string")
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        actual = collect_sorted(lines.select("byte_offset", text.words("line")))
        assert actual == [(0, ["silver", "caf"]), (1, ["i", "x", "k"])]
        assert collect_sorted(search.build_concordance(lines, "silver")) == [
            (1, 0, 1, "", "caf")
        ]
    finally:
        locale.setDefault(original_locale)


def test_next_word_frequencies_with_and_without_line_ends(spark, either_join):
    frequencies = bigrams.compute_next_word_frequencies(
        bigrams.count_transitions(make_lines_df(spark, EXAMPLE_LINES))
    )
    assert collect_sorted(frequencies) == [
        ("caf", "the", 1, 1.0, 1.0),
        ("cat", "sat", 1, 0.25, 0.5),
        ("cat", "the", 1, 0.25, 0.5),
        ("sat", "the", 1, 0.5, 1.0),
        ("the", "cat", 3, 0.75, 1.0),
    ]


def test_merged_line_stripes_match_pair_counts(spark, sample_corpus):
    lines = read_table(spark, sample_corpus, "text_lines")
    merged = stripes.merge_stripes(stripes.stripes_per_line(lines))
    assert collect_sorted(stripes.flatten_stripes(merged)) == collect_sorted(
        bigrams.pair_counts(lines)
    )


def test_stripes_can_be_merged_in_stages(spark, awkward_corpus):
    batches = read_table(spark, awkward_corpus, "stripe_batches")
    first, second = (
        stripes.merge_stripes(batches.filter(F.col("batch_id") == n)) for n in (1, 2)
    )
    staged = stripes.merge_stripes(first.union(second))
    assert collect_sorted(staged) == collect_sorted(stripes.merge_stripes(batches))


def test_merge_stripes_sums_weights(spark):
    rows = [("a", [("b", 0.5), ("c", 1.0)]), ("a", [("b", 0.25)])]
    schema = "w1 string, stripe array<struct<w2: string, weight: double>>"
    merged = stripes.merge_stripes(spark.createDataFrame(rows, schema), "weight")
    assert collect_sorted(merged) == [("a", [("b", 0.75), ("c", 1.0)])]


def test_very_long_line_is_not_truncated(spark):
    lines = make_lines_df(spark, ["one two three " * 50_000 + "last"])
    assert collect_sorted(postings.compute_term_frequencies(lines, [], "line")) == [
        ("last", 1),
        ("one", 50_000),
        ("three", 50_000),
        ("two", 50_000),
    ]
    assert ("three", [("last", 1), ("one", 49_999)]) in collect_sorted(
        stripes.stripes_per_line(lines)
    )


@pytest.mark.parametrize(
    ("operator", "n_shuffles"),
    [
        (bigrams.pair_counts, 1),
        (stripes.stripes_per_line, 0),
        (lambda lines: postings.compute_term_frequencies(lines, [], "line"), 0),
        (lambda lines: postings.build_positional_postings(lines, [], "line"), 0),
    ],
)
def test_counting_prunes_columns_and_avoids_python_udfs(
    spark, sample_corpus, operator, n_shuffles
):
    plan = get_physical_plan(operator(read_table(spark, sample_corpus, "text_lines")))
    assert plan.count("Exchange") == n_shuffles
    assert "ReadSchema: struct<line:string>" in plan
    assert "Python" not in plan
