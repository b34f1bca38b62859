"""Theme (latent topic) modeling by non-negative matrix factorization (NMF) of TF-IDF vectors."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.models.clusters import (
    document_matrix,
    build_indicator_matrix,
    init_spectral_clusters,
)
from wordloom.models.stored import TableModel
from wordloom.operators.vectors import UnitVectors
from wordloom.plans import matrices
from wordloom.plans.joins import lookup_join
from wordloom.plans.lineage import materialize
from wordloom.plans.ranking import desc_rounded, top_k

# A row has converged once no coefficient changes by more than this fraction of the largest one.
TOLERANCE = 1e-6


@dataclass(frozen=True)
class ThemeModel(TableModel):
    """NMF factors: `words` (theme_no, term, weight) and `mixes` (per-document theme `share`)."""

    words: DataFrame
    mixes: DataFrame

    @classmethod
    def fit(
        cls, vectors: UnitVectors, k: int = 8, min_gain: float = 0.02
    ) -> "ThemeModel":
        """Fit `k` themes whose non-negative mixtures best reconstruct the documents.

        Runs alternating least squares, initialized with one theme per document, until an iteration
        increases the reconstruction's squared norm by a relative gain of at most `min_gain`.
        Duplicate documents count once, so that they do not form a theme of their own.
        """
        with document_matrix(vectors, k) as matrix:
            width = matrix.width
            mixtures = build_indicator_matrix(
                init_spectral_clusters(matrix, k).withColumn("copies", F.lit(1)), width
            )
            mixture_gram, explained = matrices.gram(mixtures, width), 0.0
            while True:
                themes = _solve_nnls(matrix.onto_terms(mixtures), mixture_gram)
                theme_gram = matrices.gram(themes, width)
                mixtures = _solve_nnls(matrix.onto_vectors(themes), theme_gram)
                mixture_gram = matrices.gram(mixtures, width)
                prev_explained, explained = explained, np.sum(mixture_gram * theme_gram)
                if explained <= prev_explained * (1 + min_gain):
                    break

        # Rescale both factors so that shares are relative to unit-length themes.
        norms = np.diag(np.sqrt(np.diag(theme_gram)))
        words = matrices.times(themes, np.linalg.pinv(norms)).select(
            F.posexplode("values").alias("theme_no", "weight"), "term"
        )
        members = lookup_join(
            vectors.members, matrices.times(mixtures, norms), ["vector"]
        )
        shares = (
            members.withColumn(
                "total", F.aggregate("values", F.lit(0.0), lambda acc, x: acc + x)
            )
            .select("*", F.posexplode("values").alias("theme_no", "share"))
            .filter(F.col("share") > 0)
            .withColumn("share", F.col("share") / F.col("total"))
        )
        return cls(
            words.filter(F.col("weight") > 0), shares.drop("vector", "values", "total")
        )

    def described_mixes(self, n_words: int = 10) -> DataFrame:
        """Return `mixes` with each theme's top `n_words` terms by weight as `theme_words`."""
        top_terms = top_k(
            self.words, ["theme_no"], [desc_rounded("weight", 9), "term"], n_words
        )
        sorted_terms = F.sort_array(F.collect_list(F.struct("rank", "term")))["term"]
        theme_words = top_terms.groupBy("theme_no").agg(
            sorted_terms.alias("theme_words")
        )
        joined = lookup_join(self.mixes, theme_words, ["theme_no"])
        return joined.select(*self.mixes.columns, "theme_words")


def _solve_nnls(projections: DataFrame, gram: np.ndarray) -> DataFrame:
    """Solve non-negative least squares for each row by coordinate descent.

    Each row holds its dot products with the basis vectors; `gram` is the basis's Gram matrix.
    """

    def solve_batch(rows: np.ndarray) -> np.ndarray:
        coefficients = np.zeros_like(rows)
        active = np.arange(len(rows))
        while len(active):
            targets = rows[active]
            current = coefficients[active]
            for i in np.flatnonzero(np.diag(gram)):
                delta = (targets[:, i] - current @ gram[:, i]) / gram[i, i]
                current[:, i] = np.maximum(current[:, i] + delta, 0)
            unconverged = np.abs(current - coefficients[active]).max(
                axis=1
            ) > TOLERANCE * current.max(axis=1)
            coefficients[active], active = current, active[unconverged]
        return coefficients

    return materialize(matrices.map_rows(projections, len(gram), solve_batch))
