"""Spherical k-means over TF-IDF vectors, with centroids that span the full vocabulary."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.models.stored import TableModel
from wordloom.operators.vectors import UnitVectors
from wordloom.plans import matrices
from wordloom.plans.joins import lookup_join
from wordloom.plans.lineage import materialize, collect_aggregates

# Spectral initialization stops refining its subspace once the relative gain falls below this.
SPECTRAL_MIN_GAIN = 0.1
SEED = 1


@dataclass(frozen=True)
class DocumentMatrix:
    """Document-term matrix of distinct vectors, for multiplying dense `width`-column matrices."""

    rows: DataFrame
    width: int
    onto_terms: matrices.MatrixOperator
    onto_vectors: matrices.MatrixOperator


@dataclass(frozen=True)
class Clustering(TableModel):
    """Unit-length centroids in `centres` (cluster_no, term, weight), and document `assignments`."""

    centres: DataFrame
    assignments: DataFrame

    @classmethod
    def fit(
        cls, vectors: UnitVectors, k: int = 8, reassign_tolerance: float = 0.03
    ) -> "Clustering":
        """Run k-means until the fraction of documents to reassign is at most `reassign_tolerance`.

        Each assignment's `similarity` is the cosine similarity of the document to its centroid.
        """
        cluster_no = F.col("cluster_no")
        values = F.col("values")
        with document_matrix(vectors, k) as matrix:
            assignments = init_spectral_clusters(matrix, k)
            while True:
                cluster_sums = matrix.onto_terms(
                    build_indicator_matrix(assignments, matrix.width)
                )
                norms = np.sqrt(np.diag(matrices.gram(cluster_sums, matrix.width)))
                centroids = matrices.times(cluster_sums, np.linalg.pinv(np.diag(norms)))
                scored = materialize(
                    matrix.onto_vectors(centroids)
                    .join(assignments, "vector")
                    .withColumn("similarity", values[cluster_no])
                    .withColumn(
                        "moves", F.array_max(values) > F.col("similarity") + 1e-12
                    )
                )
                reassign_rate = F.sum(
                    F.col("moves").cast("int") * F.col("copies")
                ) / F.sum("copies")
                if (
                    collect_aggregates(scored, share=reassign_rate).share or 0
                ) <= reassign_tolerance:
                    break
                nearest = (F.array_position(values, F.array_max(values)) - 1).cast(
                    "int"
                )
                new_cluster_no = F.when(F.col("moves"), nearest).otherwise(cluster_no)
                assignments = scored.select(
                    "vector", "copies", new_cluster_no.alias("cluster_no")
                )

        weights = centroids.select(
            F.posexplode(values).alias("cluster_no", "weight"), "term"
        )
        vector_clusters = scored.select("vector", "copies", "cluster_no", "similarity")
        members = lookup_join(
            vectors.members, vector_clusters, ["vector"], load="copies"
        )
        return cls(
            weights.filter(F.col("weight") > 0), members.drop("vector", "copies")
        )


@contextmanager
def document_matrix(vectors: UnitVectors, k: int) -> Iterator[DocumentMatrix]:
    """Yield the matrix for finding `k` groups, using a width of 2 * `k` for faster convergence."""
    if k < 2:
        raise ValueError(f"it takes at least 2 groups to tell documents apart, not {k}")
    entries, width = vectors.entries, 2 * k
    rows = materialize(entries.select("vector", "copies").distinct())
    by_vector = matrices.random_matrix(rows.select("vector"), width)
    by_term = matrices.random_matrix(entries.select("term").distinct(), width)
    with matrices.two_way_multiplier(entries, by_vector, by_term, width) as operators:
        yield DocumentMatrix(rows, width, *operators)


def init_spectral_clusters(matrix: DocumentMatrix, k: int) -> DataFrame:
    """Return initial assignments (vector, copies, cluster_no) from k-means in the top-k subspace.

    Sparse vectors are nearly orthogonal, so with random initialization each one stays with the
    centroid it contributes to. Projecting onto the dominant subspace removes that noise.
    """
    subspace = matrices.compute_dominant_subspace(
        lambda dense: matrix.onto_vectors(matrix.onto_terms(dense)),
        matrices.random_matrix(matrix.rows.select("vector"), matrix.width),
        matrix.width,
        keep=k,
        min_gain=SPECTRAL_MIN_GAIN,
    )
    features = array_to_vector(matrices.l2_normalize(F.col("values"))).alias("features")
    points = materialize(
        subspace.select("vector", features).join(matrix.rows, "vector")
    )
    if points.isEmpty():
        return matrix.rows.withColumn("cluster_no", F.lit(0))
    # The row solver, unlike the block solver, handles fewer than k distinct points.
    model = KMeans(
        k=k, seed=SEED, tol=0.01, solver="row", predictionCol="cluster_no"
    ).fit(points)
    return model.transform(points).drop("features")


def build_indicator_matrix(assignments: DataFrame, width: int) -> DataFrame:
    """Return a dense one-hot matrix of cluster assignments, weighted by each vector's `copies`."""
    copies = F.col("copies").cast("double")
    values = F.transform(
        F.lit(list(range(width))),
        lambda i: F.when(F.col("cluster_no") == i, copies).otherwise(0.0),
    )
    return assignments.select("vector", values.alias("values"))
