"""Autocomplete and spelling correction for lookups, based on a (term, df) dictionary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.plans.joins import LookupTable, lookup_join
from wordloom.plans.lineage import materialize, collect_aggregates
from wordloom.plans.ranking import top_k


def suggest_completions(
    dictionary: DataFrame, lookups: DataFrame, k: int = 10
) -> DataFrame:
    """Return (prefix, term, df, rank): each lookup's top `k` completions by document frequency."""
    query_prefixes = (
        lookups.filter(F.col("term") != "")
        .select(F.col("term").alias("prefix"))
        .distinct()
    )
    prefix_lookup = LookupTable(query_prefixes, ["prefix"])
    max_length = (
        collect_aggregates(prefix_lookup.table, n=F.max(F.length("prefix"))).n or 1
    )
    lengths = F.sequence(F.lit(1), F.least(F.length("term"), F.lit(max_length)))
    term_prefixes = dictionary.select(
        "term", "df", F.explode(lengths).alias("length")
    ).select(F.left("term", "length").alias("prefix"), "term", "df")
    return top_k(
        prefix_lookup.onto(term_prefixes, "semi"), ["prefix"], [F.desc("df"), "term"], k
    )


def suggest_corrections(dictionary: DataFrame, lookups: DataFrame) -> DataFrame:
    """For each unmatched lookup, suggest the highest-df term at edit distance 1, if any.

    Both sides are expanded into single-character wildcard patterns such as "sil?er", which serve
    as the join key. A pattern matches at most one term per letter of the alphabet, which bounds
    the join fan-out.
    """
    dictionary = materialize(dictionary.select("term", "df"))
    unmatched = materialize(
        lookups.filter(F.col("term") != "")
        .groupBy("term")
        .agg(F.count_distinct("lookup_id").alias("n_lookups"))
        .join(dictionary.hint("merge"), "term", "anti")
    )

    # Pattern expansion is quadratic in word length, so skip words too long to match the other side.
    max_length = min(
        collect_aggregates(side, n=F.max(F.length("term"))).n or 0
        for side in (dictionary, unmatched)
    )
    can_match = F.length("term") <= max_length + 1
    term_patterns = _expand_term_patterns(
        dictionary.filter(can_match)
    ).withColumnRenamed("term", "suggestion")
    query_patterns = _expand_single_edit_patterns(
        unmatched.filter(can_match).select("term")
    )

    # The join key is a pattern hash, so verify the edit distance to rule out collisions.
    candidates = lookup_join(term_patterns, query_patterns, ["pattern"]).filter(
        "levenshtein(term, suggestion, 1) = 1"
    )
    best_matches = top_k(candidates, ["term"], [F.desc("df"), "suggestion"], 1)
    return unmatched.join(best_matches, "term", "left").select(
        "term", "n_lookups", "suggestion", "df"
    )


def _expand_term_patterns(terms: DataFrame) -> DataFrame:
    """Return a row per `pattern` a term matches: a wildcard at any one position, or no wildcard."""
    term, gap = F.col("term"), F.col("gap")
    pattern = F.when(
        gap < F.length(term), _wildcard_pattern("shortened", gap)
    ).otherwise(_wildcard_pattern("term"))
    return _explode_gap_positions(terms).select(
        *terms.columns, pattern.alias("pattern")
    )


def _expand_single_edit_patterns(terms: DataFrame) -> DataFrame:
    """Return a row per `pattern` produced by substituting, inserting or deleting one character."""
    gap = F.col("gap")
    edits = F.array(
        _wildcard_pattern("shortened", gap),
        _wildcard_pattern("term", gap),
        _wildcard_pattern("shortened"),
    )
    return _explode_gap_positions(terms).select(
        *terms.columns, F.explode(edits).alias("pattern")
    )


def _explode_gap_positions(terms: DataFrame) -> DataFrame:
    """Explode indices 0..length as `gap`, adding the term without that character as `shortened`."""
    exploded = terms.withColumn(
        "gap", F.explode(F.sequence(F.lit(0), F.length("term")))
    )
    return exploded.withColumn(
        "shortened", F.overlay("term", F.lit(""), F.col("gap") + 1, 1)
    )


def _wildcard_pattern(text_col: str, gap: Column | None = None) -> Column:
    """Hash the pattern formed by `text_col` with a wildcard inserted at index `gap`, if given."""
    return F.xxhash64(text_col, F.lit(-1) if gap is None else gap)
