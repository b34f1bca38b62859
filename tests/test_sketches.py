"""Tests that the approximate queries stay within their error bounds of the exact counts."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.support import corpora, plain
from tests.support.compare import collect_sorted
from wordloom.queries import sketches


@pytest.fixture(params=["medium", "awkward"])
def folder(request):
    if request.param == "awkward":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(f"{request.param}_corpus")


def group_lines_by(corpus_dir, key_func):
    groups = defaultdict(dict)
    for row in corpora.read(corpus_dir, "text_lines"):
        groups[key_func(row)][row["file_id"], row["byte_offset"]] = row["line"]
    return {group: list(lines.values()) for group, lines in groups.items()}


def test_vocabulary_sizes(spark, folder):
    lines_by_day = group_lines_by(folder, lambda row: row["loaded_at"].date())
    estimates = collect_sorted(sketches.approx_vocabulary_sizes(spark, folder))
    assert [row[0] for row in estimates] == sorted(lines_by_day)
    all_terms, all_pairs = set(), set()
    for day, *sizes in estimates:
        terms, pairs = plain.word_counts(lines_by_day[day]), plain.pair_counts(
            lines_by_day[day]
        )
        all_terms.update(terms)
        all_pairs.update(pairs)
        exact = [len(items) for items in (terms, pairs, all_terms, all_pairs)]
        assert sizes == pytest.approx(exact, rel=0.05, abs=2)


def assert_frequent_pairs(spark, corpus_dir):
    exact = plain.pair_counts(plain.read_corpus_lines(corpus_dir))
    total = exact.total()
    reported = {
        (r.w1, r.w2): r
        for r in sketches.approx_frequent_bigrams(spark, corpus_dir).collect()
    }
    assert (
        reported.keys()
        >= {pair for pair, n in exact.items() if n >= total / 2000}
        != set()
    )
    for pair, row in reported.items():
        assert row.n_total == total
        assert abs(row.n_estimate - exact[pair]) <= total / 4000 <= exact[pair]


def test_frequent_pairs(spark, folder):
    assert_frequent_pairs(spark, folder)


def test_frequent_pairs_when_cardinality_far_exceeds_sketch_capacity(spark, tmp_path):
    rng = random.Random(0)
    vocabulary = [corpora.word(n) for n in range(5000)]
    borderline = [f"{vocabulary[n]} often" for n in range(160) for _ in range(80 + n)]
    noise = [" ".join(rng.choices(vocabulary, k=101)) for _ in range(3500)]
    lines = corpora.make_line_rows(borderline + noise)
    assert_frequent_pairs(spark, corpora.write(tmp_path, text_lines=lines))


def test_term_counts(spark, folder):
    exact = plain.word_counts(plain.read_corpus_lines(folder))
    lookup_terms = {row["term"] for row in corpora.read(folder, "term_lookups")} - {
        None
    }
    estimates = sketches.approx_term_counts(spark, folder).collect()
    assert sorted(term for term, _ in estimates) == sorted(lookup_terms)
    overcounts = [estimate - exact[term] for term, estimate in estimates]
    assert min(overcounts) >= 0
    assert sum(n > exact.total() / 10_000 for n in overcounts) <= math.ceil(
        len(overcounts) / 100
    )


def test_posting_length_quantiles(spark, folder):
    lengths = {
        corpus: sorted(
            Counter(term for line in lines for term in set(plain.words(line))).values()
        )
        for corpus, lines in group_lines_by(folder, lambda row: row["corpus"]).items()
    }
    quantiles = sketches.approx_posting_length_quantiles(spark, folder).collect()
    assert Counter(row.corpus for row in quantiles) == {
        c: 4 for c in lengths if lengths[c]
    }
    for corpus, permille, doc_freq in quantiles:
        size = len(lengths[corpus])
        ranks = [
            rank for rank, length in enumerate(lengths[corpus], 1) if length == doc_freq
        ]
        assert (
            min(abs(rank - size * permille / 1000) for rank in ranks)
            <= 0.0005 * size + 1
        )


def test_file_filters(spark, folder):
    lines_by_file = group_lines_by(folder, lambda row: row["file_id"])
    file_terms = {
        file_id: plain.word_counts(lines).keys()
        for file_id, lines in lines_by_file.items()
    }
    searches = corpora.read(folder, "saved_searches")
    search_terms = {
        row["search_id"]: set(plain.words(row["wanted"])) for row in searches
    }
    candidates = {
        (s, f)
        for s in search_terms
        for f in file_terms
        if search_terms[s] and file_terms[f]
    }
    true_matches = {(s, f) for s, f in candidates if file_terms[f] >= search_terms[s]}
    reported = set(collect_sorted(sketches.approx_file_term_filter(spark, folder)))
    assert true_matches <= reported <= candidates
    assert len(reported - true_matches) <= math.ceil(
        0.02 * len(candidates - true_matches)
    )
