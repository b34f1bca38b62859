"""Evaluate batches of search queries, given as rows of (search_id, wanted, unwanted)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions.text import lower_case, group_repeated_words, words
from wordloom.operators.lines import LINE_KEY, deduplicate_lines, tokenize
from wordloom.operators.phrases import find_phrases
from wordloom.operators.postings import count_runs, compute_term_frequencies
from wordloom.plans.joins import LookupTable, lookup_join
from wordloom.plans.lineage import materialize, collect_aggregates
from wordloom.plans.ranking import desc_rounded, top_k
from wordloom.sources.sorted_parts import SortedParts

BLOCK_KEY = ["term", "block_no"]
# Push block filters down for this many of the longest posting lists. Shorter ones span few pages.
MAX_PRUNED_LISTS = 64


def parse_searches(searches: DataFrame) -> DataFrame:
    """Tokenize `wanted` and `unwanted` into distinct words, dropping searches with no wanted word."""
    parsed = searches.select(
        "search_id",
        F.array_distinct(words("wanted")).alias("wanted"),
        F.array_distinct(words("unwanted")).alias("unwanted"),
    )
    return parsed.filter(F.size("wanted") > 0)


def find_boolean_matches(
    postings: DataFrame, searches: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return (search_id, `key_cols`, n_hits) for documents with all wanted and no unwanted words."""
    query_terms = (
        parse_searches(searches)
        .select(
            "*", F.posexplode(F.concat("wanted", "unwanted")).alias("place", "term")
        )
        .select(
            "search_id",
            "term",
            F.size("wanted").alias("n_wanted"),
            (F.col("place") < F.size("wanted")).alias("is_wanted"),
        )
    )
    is_match = F.bool_and("is_wanted") & (F.count("*") == F.max("n_wanted"))
    return (
        lookup_join(postings, query_terms, ["term"])
        .groupBy("search_id", *key_cols)
        .agg(F.sum("tf").alias("n_hits"), is_match.alias("satisfied"))
        .filter("satisfied")
        .drop("satisfied")
    )


class PreparedSearches:
    """Searches that are prepared once and evaluated against successive batches of lines."""

    def __init__(self, searches: DataFrame):
        by_length = F.transform(
            "wanted", lambda word: F.struct(F.length(word), word.alias("word"))
        )
        keyed_searches = parse_searches(searches).withColumn(
            "trigger", F.array_max(by_length)["word"]
        )
        self._searches = searches
        self._triggers = LookupTable(keyed_searches, ["trigger"])

    def satisfying(self, lines: DataFrame) -> DataFrame:
        """Return (search_id, all columns of `lines`) for each search and each line that matches it.

        The join key is each search's longest wanted word, which tends to be its rarest. If there
        are too many searches to broadcast, they are evaluated against the lines' postings instead.
        """
        if not self._triggers.is_small:
            postings = compute_term_frequencies(lines, LINE_KEY, "line")
            matches = find_boolean_matches(postings, self._searches, LINE_KEY).join(
                lines, list(LINE_KEY)
            )
            return matches.select("search_id", *lines.columns)
        tokenized = lines.withColumn("held", F.array_distinct(words("line")))
        candidates = self._triggers.onto(
            tokenized.withColumn("trigger", F.explode_outer("held"))
        )
        has_all_wanted = F.size(F.array_except("wanted", "held")) == 0
        matches = candidates.filter(
            has_all_wanted & ~F.arrays_overlap("unwanted", "held")
        )
        return matches.select("search_id", *lines.columns)


def find_phrase_matches(lines: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the lines that contain `wanted` as an exact phrase, with n_hits and first_pos."""
    matches = find_phrases(
        lines.select(*LINE_KEY, words("line").alias("tokens")),
        searches.select("search_id", words("wanted").alias("phrase")),
    )
    # Deduplicate redelivered lines after matching, since there are far fewer matches than lines.
    return matches.groupBy("search_id", *LINE_KEY).agg(
        F.count_distinct("pos").alias("n_hits"), F.min("pos").alias("first_pos")
    )


def find_proximity_matches(
    positional_postings: SortedParts, searches: DataFrame, key_col: str
) -> DataFrame:
    """Return (search_id, `key_col`, span) for the documents that contain all wanted words.

    The span is the length in words of the shortest window that contains them all, in any order.
    """
    query_terms = parse_searches(searches).select(
        "search_id",
        F.size("wanted").alias("n_wanted"),
        F.explode("wanted").alias("term"),
    )
    term_lookup = LookupTable(query_terms, ["term"])
    position_pairs = F.arrays_zip(
        "positions", F.slice("positions", 2, F.size("positions"))
    )
    occurrences = (
        term_lookup.onto(positional_postings.pruned_to(term_lookup))
        .groupBy("search_id", key_col, "n_wanted")
        .agg(
            F.count("*").alias("n_found"),
            F.max(F.col("positions")[0]).alias("first_reach"),
            F.flatten(F.collect_list(position_pairs)).alias("steps"),
        )
        .filter(F.col("n_found") == F.col("n_wanted"))
        .select("*", F.inline("steps").alias("start", "next"))
        .drop("steps")
    )
    # Try each occurrence as the span start. The span must extend to every term's first occurrence
    # and, for each occurrence before the start, to the next occurrence of the same term.
    position_window = Window.partitionBy("search_id", key_col, "n_wanted").orderBy(
        "start"
    )
    preceding_rows = position_window.rowsBetween(Window.unboundedPreceding, -1)
    span_end = F.greatest("first_reach", F.max("next").over(preceding_rows))
    is_valid_start = F.count_if(F.col("next").isNull()).over(preceding_rows) == 0
    spans = occurrences.withColumn(
        "span", F.when(is_valid_start, span_end - F.col("start") + 1)
    )
    return spans.groupBy("search_id", key_col).agg(F.min("span").alias("span"))


def get_top_postings_by_tf(
    blocks: SortedParts, requests: DataFrame, k: int = 10
) -> DataFrame:
    """Return each requested term's top `k` postings by tf, from line index blocks with skip data.

    These postings must be in the term's top `k` blocks by max_tf, so those blocks are selected from
    the skip data alone and no others are exploded. For the longest lists, the block filter is
    pushed down to the scan, which skips Parquet pages that contain only unselected blocks.
    """
    term_lookup = LookupTable(requests.select("term").distinct(), ["term"])
    pruned_blocks = blocks.pruned_to(term_lookup)
    skip_data = term_lookup.onto(
        pruned_blocks.select("term", "block_no", "max_tf", "df"), "semi"
    )
    top_blocks = LookupTable(
        top_k(skip_data, ["term"], [F.desc("max_tf"), "block_no"], k), BLOCK_KEY
    )
    blocks_by_term = top_blocks.table.groupBy("term", "df").agg(
        F.collect_list("block_no")
    )
    for term, _, block_numbers in blocks_by_term.orderBy(F.desc("df"), "term").take(
        MAX_PRUNED_LISTS
    ):
        pruned_blocks = pruned_blocks.filter(
            (F.col("term") != term) | F.col("block_no").isin(block_numbers)
        )
    selected_blocks = top_blocks.onto_even(pruned_blocks, "semi")
    postings = selected_blocks.select("term", F.inline("postings"))
    return top_k(postings, ["term"], [F.desc("tf"), *LINE_KEY], k)


def rank_by_bm25(
    documents: DataFrame,
    searches: DataFrame,
    key_col: str,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return the top `k` documents by BM25 score for each search. `unwanted` is ignored."""
    query_terms = parse_searches(searches).select(
        "search_id", F.explode("wanted").alias("term")
    )
    term_lookup = LookupTable(query_terms, ["term"])
    postings = materialize(_build_bm25_postings(documents, key_col, term_lookup.table))
    corpus_stats = collect_aggregates(
        postings.filter("is_first"), size=F.count("*"), length=F.avg("length")
    )

    hits = postings.filter("is_asked")
    df = F.col("df")
    tf = F.col("tf")
    doc_frequencies = term_lookup.onto(
        hits.groupBy("term").agg(F.count("*").alias("df"))
    )
    idf = F.ln(1 + (corpus_stats.size - df + 0.5) / (df + 0.5))
    length_norm = k1 * (1 - b + b * F.col("length") / F.lit(corpus_stats.length))
    scores = (
        lookup_join(hits, doc_frequencies, ["term"], load="df")
        .groupBy("search_id", key_col)
        .agg(F.sum(idf * (k1 + 1) * tf / (tf + length_norm)).alias("score"))
    )
    return top_k(scores, ["search_id"], [desc_rounded("score", 8), key_col], k)


def build_concordance(lines: DataFrame, term: str, width: int = 5) -> DataFrame:
    """Return each occurrence of `term`, with its `pos` and up to `width` words per side in its line."""
    # Pre-filter by substring so that most lines are neither tokenized nor shuffled.
    candidates = lines.select(*LINE_KEY, "line").filter(
        lower_case("line").contains(term)
    )
    word_index = F.col("place")
    n_before = F.least(word_index, F.lit(width))
    return (
        tokenize(deduplicate_lines(candidates))
        .select("*", F.posexplode_outer("words").alias("place", "word"))
        .filter(F.col("word") == term)
        .select(
            *LINE_KEY,
            (word_index + 1).alias("pos"),
            F.array_join(
                F.slice("words", word_index + 1 - n_before, n_before), " "
            ).alias("left_words"),
            F.array_join(F.slice("words", word_index + 2, width), " ").alias(
                "right_words"
            ),
        )
    )


def _build_bm25_postings(
    documents: DataFrame, key_col: str, query_terms: DataFrame
) -> DataFrame:
    """Return postings for the query terms (`is_asked`) and each document's first word (`is_first`).

    Each posting carries its document's `length`, so the same pass also yields corpus statistics.
    """
    tokenized = documents.withColumn("words", words("text")).withColumns(
        {"length": F.size("words"), "first_word": F.get("words", 0)}
    )
    postings = count_runs(
        tokenized, group_repeated_words("words"), [key_col, "length", "first_word"]
    ).select(
        "term",
        key_col,
        "length",
        "tf",
        (F.col("term") == F.col("first_word")).alias("is_first"),
    )
    flagged_terms = query_terms.select("term", F.lit(True).alias("is_asked")).distinct()
    return lookup_join(postings, flagged_terms, ["term"], "left").filter(
        "is_asked OR is_first"
    )
