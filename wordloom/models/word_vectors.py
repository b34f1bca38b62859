"""Dense word vectors from the co-occurrence matrix, following Levy, Goldberg and Dagan (2015).

The positive pointwise mutual information (PPMI) matrix is reduced to its dominant eigenvectors.
Unlike a neural model, this holds no part of the vocabulary in a single process, needs no minimum
count, and scans the corpus twice regardless of how many iterations the reduction takes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.errors import require_positive
from wordloom.operators.cooccurrence import count_cooccurrences
from wordloom.operators.vocabulary import count_words
from wordloom.plans import matrices
from wordloom.plans.eigenvectors import compute_dominant_eigenvectors
from wordloom.plans.joins import LookupTable
from wordloom.plans.lineage import releasing_shuffles, collect_aggregates
from wordloom.sources.filesystem import as_table


def learn_word_vectors(
    lines: DataFrame, size: int = 32, window_size: int = 2, tolerance: float = 1e-3
) -> DataFrame:
    """Return (term, n, vector) for every word, with L2-normalized vectors.

    Iterates until every eigenvector's residual is within `tolerance`. A word that has no positive
    PMI with any neighbor gets a zero vector.
    """
    require_positive("size", size)
    vocabulary = count_words(lines)
    ppmi = compute_positive_pmi(count_cooccurrences(lines, window_size))
    eigenvectors = compute_dominant_eigenvectors(ppmi, size, tolerance, power=0.5)
    eigenvectors = eigenvectors.withColumnRenamed("key", "term")
    values = F.coalesce(
        matrices.l2_normalize(F.col("values")), F.array_repeat(F.lit(0.0), size)
    )
    return vocabulary.join(eigenvectors.hint("merge"), "term", "left").select(
        "term", "n", values.cast("array<float>").alias("vector")
    )


def compute_positive_pmi(counts: DataFrame) -> DataFrame:
    """Return (w1, w2, weight) for the entries of a symmetric count matrix with positive PMI."""
    with releasing_shuffles(counts.sparkSession):
        counts = as_table(counts, "counts")
    marginals = counts.groupBy("w1").agg(F.sum("n").cast("double").alias("total"))
    totals = LookupTable(marginals, ["w1"], load="total")
    grand_total = F.lit(collect_aggregates(totals.table, n=F.sum("total")).n)
    # The matrix is symmetric, so transposing it lets both words use the same totals lookup.
    transposed = totals.onto_stored(counts).select(
        "w2", "w1", F.col("n") / F.col("total")
    )
    lift = F.col("share") * grand_total / F.col("total")
    joined = totals.onto_stored(transposed.toDF("w1", "w2", "share"))
    return joined.filter(lift > 1).select("w1", "w2", F.ln(lift).alias("weight"))
