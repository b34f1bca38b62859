"""Token counts and learned topic labels for documents that lack them.

Each text is reduced to a sketch of a few hundred dimensions by signed feature hashing of its
distinct words. Topics are k-means clusters of the L2-normalized sketches. Training scans the texts
once; each iteration then runs over the stored sketches of all documents and collects only sums.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.errors import require_positive
from wordloom.llm.frames import text_bytes, with_arrow_columns
from wordloom.llm.importance import split_words
from wordloom.sources.filesystem import as_table

SKETCH_DIM = 512
# Number of most frequent languages that are mean-centered separately. The rest share one mean.
MAX_LANGUAGES = 255
# Sample size and number of random restarts used to initialize the centroids.
SEED_ROWS, SEED_TRIES = 2048, 8
# Stop when an iteration improves the explained variance by less than this fraction.
TOLERANCE = 0.02
# Sums use fixed-point units of 1 / FIXED_POINT_SCALE, so summation order cannot affect them.
FIXED_POINT_SCALE = 2**20


@dataclass(frozen=True)
class TopicModel:
    """Topic centroids (`centres`), stored as offsets from the `means` of the `languages`.

    Without per-language mean centering, a multilingual corpus would simply cluster by language.
    """

    languages: list[str]
    means: np.ndarray
    centres: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, n_topics: int = 8, seed: int = 0
    ) -> "TopicModel":
        """Fit up to `n_topics` topics on all rows of (text, lang). Empty input yields one topic."""
        require_positive("n_topics", n_topics)
        texts = documents.select("lang", "text")
        with_sketches = with_arrow_columns(
            texts, _sketch_batch, "sketch binary", text_bytes("text")
        )
        sketches = as_table(with_sketches.drop("text"), "sketches")
        language_counts = (
            sketches.dropna().groupBy("lang").count().orderBy(F.desc("count"), "lang")
        )
        languages = [row.lang for row in language_counts.take(MAX_LANGUAGES)]
        model = cls(
            languages,
            np.zeros((len(languages) + 1, SKETCH_DIM)),
            np.zeros((1, SKETCH_DIM)),
        )
        means, _ = model._averages(
            sketches, len(model.means), lambda _, language_ids: language_ids
        )
        model = replace(model, means=means)

        sample = sketches.orderBy(F.xxhash64(F.lit(seed), "sketch", "lang")).limit(
            SEED_ROWS
        )
        offsets, _ = model._offsets(*sample.select("sketch", "lang").toArrow().columns)
        if not len(offsets):
            return model
        rng = np.random.default_rng(seed)
        _, centroids = max(
            (_cluster_in_memory(offsets, n_topics, rng) for _ in range(SEED_TRIES)),
            key=lambda result: result[0],
        )

        def update_centroids(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return model._averages(
                sketches,
                len(centroids),
                lambda vectors, _: _find_nearest_centroids(vectors, centroids),
            )

        return replace(model, centres=_run_kmeans(centroids, update_centroids)[1])

    def label(self, documents: DataFrame) -> DataFrame:
        """Add `n_tokens`, the number of ASCII-whitespace-delimited tokens in `text`, and `topic`.

        The topic is the index of the nearest centroid, with ties going to the lower index. Every
        row is assigned a topic, even if its text is null or empty.
        """

        def label_batch(texts: pa.Array, languages: pa.Array) -> tuple:
            offsets, _ = self._offsets(
                pa.array(_sketch_batch(texts)[0], pa.binary()), languages
            )
            return [
                len(text.as_py().split()) for text in texts
            ], _find_nearest_centroids(offsets, self.centres)

        label_schema = "n_tokens bigint, topic bigint"
        return with_arrow_columns(
            documents, label_batch, label_schema, text_bytes("text"), F.col("lang")
        )

    def _offsets(
        self, sketches: pa.Array, languages: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each normalized sketch minus its language mean, along with its language index."""
        vectors = np.frombuffer(b"".join(sketches.to_pylist()), np.int8).reshape(
            -1, SKETCH_DIM
        )
        known_languages = pa.array(self.languages, languages.type)
        language_ids = (
            pc.index_in(languages, known_languages)
            .fill_null(len(known_languages))
            .to_numpy()
        )
        offsets = vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1)
        offsets -= self.means[language_ids]
        return offsets, language_ids

    def _averages(
        self, sketches: DataFrame, n_groups: int, assign_groups: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean offset and size of each group from `assign_groups(offsets, language_ids)`."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((n_groups, SKETCH_DIM + 1), np.int64)
            for batch in batches:
                offsets, language_ids = self._offsets(batch["sketch"], batch["lang"])
                sums += _sum_by_cluster(
                    offsets, assign_groups(offsets, language_ids), n_groups
                )
            yield pa.record_batch(
                {"cell": np.flatnonzero(sums), "amount": sums[sums != 0]}
            )

        partial_sums = sketches.mapInArrow(sum_partition, "cell long, amount long")
        cell_sums = (
            partial_sums.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
        )
        totals = np.zeros((n_groups, SKETCH_DIM + 1), np.int64)
        totals.flat[cell_sums["cell"].to_numpy()] = cell_sums["amount"].to_numpy()
        return _compute_means_and_sizes(totals)


def _sketch_batch(texts: pa.Array) -> tuple:
    def sketch_text(text: bytes) -> bytes:
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh3_64_digest, set(split_words(text)))), np.int64
        )
        bucket_counts = np.bincount(hashes % (2 * SKETCH_DIM), minlength=2 * SKETCH_DIM)
        return (
            (bucket_counts[:SKETCH_DIM] - bucket_counts[SKETCH_DIM:])
            .clip(-127, 127)
            .astype(np.int8)
            .tobytes()
        )

    return ([sketch_text(text.as_py()) for text in texts],)


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (2 * vectors @ centroids.T - np.square(centroids).sum(axis=1)).argmax(axis=1)


def _sum_by_cluster(
    vectors: np.ndarray, assignments: np.ndarray, n_clusters: int
) -> np.ndarray:
    membership = (assignments == np.arange(n_clusters)[:, None]).astype(float)
    return np.column_stack(
        [membership @ np.rint(vectors * FIXED_POINT_SCALE), membership.sum(axis=1)]
    ).astype(int)


def _compute_means_and_sizes(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return sums[:, :-1] / FIXED_POINT_SCALE / sums[:, -1:].clip(1), sums[:, -1]


def _run_kmeans(
    centroids: np.ndarray, update_centroids: Callable
) -> tuple[float, np.ndarray]:
    """Run k-means iterations until the explained variance converges, dropping empty clusters."""
    explained_variance = 0.0
    while True:
        centroids, sizes = update_centroids(centroids)
        previous_variance = explained_variance
        explained_variance = sizes @ np.square(centroids).sum(axis=1)
        centroids = centroids[sizes > 0]
        if explained_variance <= previous_variance * (1 + TOLERANCE):
            return explained_variance, centroids


def _cluster_in_memory(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run k-means from a random partition, as single high-dimensional vectors make noisy seeds."""

    def compute_centroids(assignments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _compute_means_and_sizes(
            _sum_by_cluster(vectors, assignments, n_clusters)
        )

    centroids, _ = compute_centroids(rng.integers(n_clusters, size=len(vectors)))
    return _run_kmeans(
        centroids,
        lambda centroids: compute_centroids(
            _find_nearest_centroids(vectors, centroids)
        ),
    )
