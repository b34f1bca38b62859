"""Build postings (one row per term and document, with term frequency tf) and inverted indexes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.errors import InvalidStoreError
from wordloom.functions.text import term_positions, group_repeated_words, words
from wordloom.plans.blocks import aggregate_into_blocks
from wordloom.plans.joins import SAMPLE_FRACTION, lookup_join, with_group_totals
from wordloom.plans.lineage import materialize, collect_aggregates
from wordloom.plans.ranking import desc_rounded, top_k
from wordloom.plans.sizing import validate_list_lengths
from wordloom.sources.filesystem import as_table, ensure_deterministic

# A 3 GB, two-core executor can aggregate and write posting lists of twice this length.
MAX_POSTING_LIST_LENGTH = 2_000_000


def compute_term_frequencies(
    documents: DataFrame, key: Sequence[str], text_col: str = "text"
) -> DataFrame:
    """Return (term, `key`, tf) from a DataFrame with one row per document, without a shuffle."""
    return count_runs(documents, group_repeated_words(words(text_col)), key)


def count_runs(df: DataFrame, runs: Column, keep_cols: Sequence[str]) -> DataFrame:
    """Explode each row's `group_repeated_words` runs into (term, `keep_cols`, tf)."""
    return (
        df.select(*keep_cols, F.explode(runs).alias("run"))
        .withColumn("term", F.substring_index("run", " ", 1))
        .select(
            "term",
            *keep_cols,
            F.expr("octet_length(run) div (octet_length(term) + 1) AS tf"),
        )
    )


def build_positional_postings(
    documents: DataFrame, key: Sequence[str], text_col: str = "text"
) -> DataFrame:
    """Like `compute_term_frequencies`, but also return the term's `positions` in ascending order."""
    postings = documents.select(*key, F.inline(term_positions(text_col)))
    return postings.select("term", *key, "tf", "positions")


def build_multi_line_postings(lines: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return (term, `key`, tf, n_lines), treating all lines with the same key as one document."""
    grouped = compute_term_frequencies(lines, key, "line").groupBy("term", *key)
    return grouped.agg(F.sum("tf").alias("tf"), F.count("*").alias("n_lines"))


def compute_document_frequencies(
    lines: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return (`group_cols`, term, df), where df is the number of lines containing the term."""
    line_terms = lines.select(
        *group_cols, F.explode(F.array_distinct(words("line"))).alias("term")
    )
    return line_terms.groupBy(*group_cols, "term").agg(F.count("*").alias("df"))


def with_document_frequency(postings: DataFrame) -> DataFrame:
    """Add each term's document frequency, df, to stored or materialized postings."""
    return with_group_totals(postings, ["term"], df=F.count("*"))


def compute_tf_histogram(postings: DataFrame) -> DataFrame:
    """Count documents per term and term frequency, returning (term, tf, n_docs)."""
    return postings.groupBy("term", "tf").agg(F.count("*").alias("n_docs"))


def with_tf_histogram_counts(postings: DataFrame) -> DataFrame:
    """Add n_docs_with_tf, the number of postings with the same term and tf."""
    histogram = compute_tf_histogram(postings).withColumnRenamed(
        "n_docs", "n_docs_with_tf"
    )
    joined = lookup_join(postings, histogram, ["term", "tf"], load="n_docs_with_tf")
    return joined.select(*postings.columns, "n_docs_with_tf")


def build_inverted_index(
    documents: DataFrame,
    key: Sequence[str],
    text_col: str = "text",
    block_size: int = 128,
) -> DataFrame:
    """Return (term, block_no, df, postings), with posting lists sorted by `key` and split into blocks.

    Only a term's last block can have fewer than `block_size` postings. Documents are tokenized
    map-side, and their postings are shuffled once.
    """
    stable_documents = ensure_deterministic(
        documents.select(*key, text_col), "documents"
    )
    postings = compute_term_frequencies(stable_documents, key, text_col)
    sample = compute_term_frequencies(
        stable_documents.sample(SAMPLE_FRACTION, seed=0), key, text_col
    )
    return _build_posting_blocks(postings, sample, key, block_size, df=F.lit(1))


def validate_posting_blocks(blocks: DataFrame) -> None:
    """Raise unless each term's blocks are numbered consecutively from 0 and total df postings.

    Only a few numbers per block are shuffled. A term missing all its blocks cannot be detected.
    """
    term_stats = blocks.groupBy("term").agg(
        F.min("df").alias("df"),
        F.sum(F.size("postings")).alias("n_postings"),
        F.expr(
            "min(df) = max(df) AND min(block_no) = 0 AND max(block_no) = count(*) - 1"
            " AND count(DISTINCT block_no) = count(*) AS is_in_sequence"
        ),
    )
    invalid_terms = term_stats.filter(
        "(is_in_sequence AND n_postings = df) IS NOT TRUE"
    )
    if first_invalid := invalid_terms.orderBy("term").first():
        raise InvalidStoreError(
            f"the list of {first_invalid.term!r} has lost, repeated or foreign blocks: they hold"
            f" {first_invalid.n_postings} postings for a df of {first_invalid.df}"
        )


def assemble_posting_lists(
    blocks: DataFrame, longest: int = MAX_POSTING_LIST_LENGTH
) -> DataFrame:
    """Merge stored blocks into one (term, df, postings) row per term.

    Raises before merging if any posting list is incomplete or has more than `longest` postings.
    """
    validate_posting_blocks(blocks)
    alternatives = "the blocks of `read_index_sequence_files`, or the rows of `import_document_index`"
    validate_list_lengths(blocks.select("term", "df"), longest, alternatives)
    sorted_blocks = F.sort_array(F.collect_list(F.struct("block_no", "postings")))
    return blocks.groupBy("term", "df").agg(
        F.flatten(sorted_blocks["postings"]).alias("postings")
    )


def build_named_inverted_index(
    named_lines: DataFrame, block_size: int = 1024
) -> DataFrame:
    """Return (term, df, n_docs, first_pos, postings) for documents keyed by `doc_name`.

    Postings are sorted by name and split into blocks of at most `block_size`. df counts the lines
    containing the term, so it can exceed n_docs, the length of the full posting list.
    """
    postings = as_table(
        build_multi_line_postings(named_lines, ["doc_name"]), "postings"
    )
    sample = postings.sample(SAMPLE_FRACTION, seed=0)
    term_sums = {"df": F.col("n_lines"), "n_docs": F.lit(1)}
    blocks = _build_posting_blocks(
        postings, sample, ["doc_name"], block_size, **term_sums
    )
    first_pos = F.col("block_no") * block_size + 1
    return blocks.select(
        "term", "df", "n_docs", first_pos.alias("first_pos"), "postings"
    )


def with_skip_data(blocks: DataFrame) -> DataFrame:
    """Add statistics to each line index block so readers can skip it without reading its postings."""
    first = F.element_at("postings", 1)
    last = F.element_at("postings", -1)
    return blocks.select(
        "term",
        "block_no",
        F.size("postings").cast("long").alias("n_postings"),
        first["file_id"].alias("first_file_id"),
        first["byte_offset"].alias("first_offset"),
        last["file_id"].alias("last_file_id"),
        last["byte_offset"].alias("last_offset"),
        F.array_max("postings.tf").alias("max_tf"),
        "df",
        "postings",
    )


def with_tfidf(postings: DataFrame, key: str) -> DataFrame:
    """Add df and score = tf * ln(N / df), where N counts the documents with at least one word."""
    postings = materialize(postings)
    n_documents = collect_aggregates(postings, n=F.count_distinct(key)).n
    return with_document_frequency(postings).withColumn(
        "score", F.col("tf") * F.ln(n_documents / F.col("df"))
    )


def get_top_tfidf_terms(postings: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Return each document's top `k` terms by TF-IDF score, breaking ties alphabetically."""
    scored = with_tfidf(postings.select("term", key, "tf"), key).select(
        key, "term", "tf", "score"
    )
    return top_k(scored, [key], [desc_rounded("score", 8), "term"], k)


def _build_posting_blocks(
    postings: DataFrame,
    sample: DataFrame,
    key: Sequence[str],
    block_size: int,
    **term_sums: Column,
) -> DataFrame:
    sorted_postings = F.sort_array(F.collect_list(F.struct(*key, "tf"))).alias(
        "postings"
    )
    return aggregate_into_blocks(
        postings, sample, "term", key, block_size, sorted_postings, **term_sums
    )
