"""Tests that n-grams of several lengths are counted with a single shuffle of token positions."""

import random

from tests.support import corpora
from tests.support.compare import assert_matches_sql
from tests.support.traffic import shuffle_traffic
from wordloom.operators import cooccurrence
from wordloom.queries import bigrams
from wordloom.sources.tables import read_table


def make_high_cardinality_lines(spark):
    """Return 200 lines of 50 random words, with almost no repeated n-grams."""
    rng = random.Random(0)
    vocabulary = [corpora.word(n) for n in range(300)]
    rows = [(" ".join(rng.choices(vocabulary, k=50)),) for _ in range(200)]
    return spark.createDataFrame(rows, "line string").coalesce(1)


def write_common_prefix_corpus(corpus_dir):
    """Write a skewed corpus in which nearly all lines and articles share a two-word prefix."""
    texts = [
        f"of the {corpora.word(n % 70)} {corpora.word(n % 51)} end" for n in range(5000)
    ]
    articles = [
        (article_id, None, text)
        for article_id, text in enumerate([*texts[::50], "end of new"])
    ]
    tables = {
        "text_lines": corpora.make_line_rows([*texts, None]),
        "articles": articles,
    }
    return corpora.write(
        corpus_dir, **dict.fromkeys(corpora.EDGE_CASE_TABLES, []) | tables
    )


def test_each_token_position_is_shuffled_once_for_all_ngram_lengths(spark):
    with shuffle_traffic(spark) as shuffle_metrics:
        cooccurrence.find_frequent_ngrams(make_high_cardinality_lines(spark)).collect()
    assert 0 < shuffle_metrics.n_rows < 11_000


def test_skewed_prefix_is_counted_exactly_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cooccurrence, "PLACES_PER_TASK", 1500)
    corpus_dir = write_common_prefix_corpus(tmp_path)
    _, skewed_df = cooccurrence.count_ngrams_by_head(
        read_table(spark, corpus_dir, "text_lines"), (3, 4)
    )
    assert {row.head for row in skewed_df.collect()} == {"of the"}
    actual = bigrams.ngram_relative_frequencies(spark, corpus_dir).toArrow()
    assert_matches_sql(actual, bigrams.FREQUENT_NGRAMS_SQL, corpus_dir)
