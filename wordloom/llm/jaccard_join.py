"""An exact Jaccard self-join of shingle sets, using R-trees of count vectors.

The index follows Zhang et al., "A Transformation-Based Framework for KNN Set Similarity Search"
(2020): tokens are hashed into groups, each set becomes a vector of group counts, the sum of the
element-wise minima is an upper bound on the overlap, and the remaining candidate pairs are
verified. Three changes adapt it to a text corpus:

- Only shared shingles are counted, and all shingles of a passage hash to one group. This keeps the
  bound tight for long texts, and for texts that differ only in shingles unique to them.
- Bounding boxes of unrelated points all overlap, so a single tree would compare nearly all pairs
  of similar size. Matching sets must share one of their rarest passages (prefix filtering), so a
  set is indexed only in the trees of those passages. No matches are lost.
- Connected components do not need edges within a component. The search is repeated as components
  grow, so a large cluster of near-duplicates costs a few verifications per document rather than
  one per pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.errors import require_positive
from wordloom.graphs.components import connected_components
from wordloom.llm.count_forest import CountForest
from wordloom.llm.frames import nest_columns, unnest_columns, with_arrow_columns
from wordloom.llm.shingle_sets import (
    summarize_shingle_sets,
    prefilter_candidates,
    find_shared_passages,
)
from wordloom.llm.trie_join import union_groups
from wordloom.plans.joins import LookupTable, lookup_join, with_group_totals
from wordloom.plans.sieve import BloomFilter
from wordloom.plans.sizing import compact

# Candidates verified per component in the first search, and the multiplier for each later search.
FIRST_QUOTA, QUOTA_GROWTH = 2, 64


class JaccardJoin:
    """Matches (integer doc_id, text) rows whose shingle sets are at least `percent` similar.

    Texts are compared in full, regardless of length. Null texts and texts without words have an
    empty set, which matches nothing. The threshold is inclusive. Rows with the same id count as
    one document, with one of their texts chosen deterministically; rows with a null id are dropped.
    Other columns are ignored, and empty input returns no rows. The texts are scanned three times.
    """

    def __init__(
        self,
        documents: DataFrame,
        shingle_words: int = 5,
        percent: int = 80,
        n_groups: int = 64,
        page_points: int = 512,
    ):
        require_positive("shingle_words", shingle_words)
        require_positive("n_groups", n_groups)
        require_positive("page_points", page_points)
        if percent not in range(1, 101):
            raise ValueError(
                f"percent must be a whole number from 1 to 100, not {percent!r}"
            )
        self._percent = percent
        self._page_points = page_points
        texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
        texts = texts.dropna(subset="id")
        self._documents = compact(summarize_shingle_sets(texts, shingle_words))
        self._classes = compact(
            self._documents.filter(F.col("size") > 0)
            .groupBy("digest", "size")
            .agg(
                F.min("id").alias("id"),
                F.max("n_rows").alias("n_rows"),
                F.count("*").alias("n_copies"),
            )
        )
        candidates = prefilter_candidates(texts, self._classes, shingle_words, percent)
        self._sets = LookupTable(
            find_shared_passages(texts, candidates, shingle_words), ["id"]
        )
        self._points = compact(
            _build_count_vectors(self._sets.table, percent, n_groups)
        )
        self._entries = compact(_assign_points_to_trees(self._points))

    def members(self) -> DataFrame:
        """Return (doc_id, n_shingles, class_id), grouping documents with identical shingle sets.

        `class_id` is the minimum id with the same set, or the document's own id if it is empty.
        """
        return self._label_documents(
            self._classes.withColumn("label", F.col("id")), "class_id"
        )

    def links(self) -> DataFrame:
        """Return (class_a, class_b, n_common, jaccard) for all matching classes, smaller id first.

        Near-duplicates all match each other, so use `components` instead for large clusters.
        """
        forest = self._forest(self._entries, self._singletons())
        id_columns = "id", "other_id"
        return self._verified(forest.candidates(self._page_points)).select(
            F.least(*id_columns).alias("class_a"),
            F.greatest(*id_columns).alias("class_b"),
            "n_common",
            (F.col("n_common") / F.col("n_either")).alias("jaccard"),
        )

    def components(self) -> DataFrame:
        """Return (doc_id, n_shingles, component_id), labeling each component by its minimum id.

        A component with more candidates than its quota is searched again with a larger quota,
        until every candidate pair has been verified or falls within a single component.
        """
        entries = self._entries
        labels = self._singletons()
        quota = FIRST_QUOTA
        labels = self._merged(
            labels, self._forest(entries, labels).nearby_candidates(quota)
        )
        while True:
            quota *= QUOTA_GROWTH
            candidates = self._forest(entries, labels).candidates(
                self._page_points, quota
            )
            unfinished = candidates.filter(F.col("rank") == quota).select("component")
            previous_labels = labels
            labels = self._merged(labels, candidates)
            if unfinished.isEmpty():
                break
            pending = lookup_join(previous_labels, unfinished, ["component"], "semi")
            trees = (
                entries.join(pending.hint("merge"), "id", "semi")
                .select("tree")
                .distinct()
            )
            entries = compact(lookup_join(entries, trees, ["tree"], "semi"))
        classes = self._classes.join(
            labels.select("id", "component").hint("merge"), "id", "left"
        )
        labeled = classes.withColumn("label", F.coalesce("component", "id"))
        return self._label_documents(labeled, "component_id")

    def _singletons(self) -> DataFrame:
        return self._points.selectExpr(
            "id", "size", "id AS component", "1L AS n_members", "size AS least_size"
        )

    def _forest(self, entries: DataFrame, labels: DataFrame) -> CountForest:
        """Build the index with large components first, in separate pages, and the rest by size."""
        points = self._points.drop("size", "rarest").join(labels.hint("merge"), "id")
        tree_points = entries.join(points.hint("merge"), "id")
        tree_points = tree_points.withColumn("bulk", F.floor(F.log(16.0, "n_members")))
        sort_order = [F.desc("bulk"), "least_size", "component", "size", "id"]
        return CountForest(tree_points, sort_order, self._percent)

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold, with intersection and union sizes."""
        renames = {
            name: f"other_{name}" for name in ("id", "size", "passages", "weights")
        }
        swapped = candidates.withColumnRenamed("id", "own_id").withColumnRenamed(
            "other_id", "id"
        )
        pairs = (
            self._sets.onto(swapped)
            .withColumnsRenamed(renames)
            .withColumnRenamed("own_id", "id")
        )
        array_cols = map(F.col, ("passages", "weights", "other_passages"))
        overlaps = with_arrow_columns(
            self._sets.onto_even(pairs), _compute_overlaps, "n_common long", *array_cols
        )
        union_size = F.col("size") + F.col("other_size") - F.col("n_common")
        matches = overlaps.filter(100 * F.col("n_common") >= self._percent * union_size)
        return matches.withColumn("n_either", union_size)

    def _merged(self, labels: DataFrame, candidates: DataFrame) -> DataFrame:
        """Merge the components connected by verified candidates and return the updated labels."""
        endpoints = "component AS src", "other_component AS dst"
        edges = compact(self._verified(candidates).selectExpr("region", *endpoints))
        if edges.isEmpty():
            return labels
        by_region = edges.hint("rebalance", "region").sortWithinPartitions("region")
        star_edges = by_region.mapInArrow(_contract_to_stars, "src long, dst long")
        label_mapping = connected_components(star_edges).toDF("component", "merged")
        updated = lookup_join(labels, label_mapping, ["component"], "left")
        updated = updated.select(
            "id", "size", F.coalesce("merged", "component").alias("component")
        )
        aggregates = {"n_members": F.count("*"), "least_size": F.min("size")}
        return compact(with_group_totals(compact(updated), ["component"], **aggregates))

    def _label_documents(self, classes: DataFrame, name: str) -> DataFrame:
        """Assign each document the `label` of its class, or its own id if it has no class."""
        overrides = classes.filter(
            (F.col("n_copies") > 1) | (F.col("label") != F.col("id"))
        )
        overrides = overrides.select("digest", "n_copies", "label")
        labeled = lookup_join(
            self._documents, overrides, ["digest"], "left", load="n_copies"
        )
        columns = "id", "size", F.coalesce("label", "id")
        return labeled.select(*columns).toDF("doc_id", "n_shingles", name)


def deduplicate_by_component(documents: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the document with the minimum id in each of `components`, preserving all columns.

    Rows with the same id are kept or dropped together. Rows missing from `components`, such as
    those with a null id, are kept. A Bloom filter lets most retained texts bypass the join.
    """
    duplicates = components.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    duplicate_ids = LookupTable(duplicates, ["doc_id"])
    nested = nest_columns(documents, doc_id=F.col("doc_id").cast("long"))
    candidates, retained = BloomFilter(duplicate_ids.table, ["doc_id"]).split(nested)
    return unnest_columns(retained).union(
        unnest_columns(duplicate_ids.onto_even(candidates, "anti"))
    )


def _build_count_vectors(sets: DataFrame, percent: int, n_groups: int) -> DataFrame:
    """Return (id, size, counts, reach, rarest) for sets with enough shared shingles to match.

    `rarest` is the prefix filter: a matching set must contain one of these passages, because the
    remaining ones have too few shingles to meet the threshold.
    """

    def vectorize_batch(
        sizes: pa.Array, passage_lists: pa.Array, weight_lists: pa.Array
    ) -> tuple:
        counts, max_match_sizes, prefixes = [], [], []
        for size, passages, weights in zip(
            sizes.to_pylist(), passage_lists, weight_lists
        ):
            passages = passages.values.to_numpy()
            weights = weights.values.to_numpy()
            suffix_sums = np.cumsum(weights[::-1], dtype=np.int64)[::-1]
            counts.append(
                np.bincount(passages % n_groups, weights, n_groups).astype(np.int32)
            )
            max_match_sizes.append((100 + percent) * suffix_sums[0] // percent - size)
            prefixes.append(passages[100 * suffix_sums >= percent * size])
        return counts, max_match_sizes, prefixes

    schema = "counts array<int>, reach long, rarest array<long>"
    vectors = with_arrow_columns(
        sets, vectorize_batch, schema, *map(F.col, ("size", "passages", "weights"))
    )
    return vectors.filter(F.size("rarest") > 0).drop("passages", "weights")


def _assign_points_to_trees(points: DataFrame) -> DataFrame:
    """Return the (tree, id) index entries.

    Passages with the same minimum document id share a tree, so near-duplicates need few trees.
    """
    postings = points.select("id", F.explode("rarest").alias("passage"))
    trees = postings.groupBy("passage").agg(
        F.min("id").alias("tree"), F.count("*").alias("n_holders")
    )
    entries = lookup_join(
        postings, trees.filter(F.col("n_holders") > 1), ["passage"], load="n_holders"
    )
    return entries.select("tree", "id").distinct()


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the paths within each batch of edges to reduce the number of shuffle rounds."""
    for batch in batches:
        endpoints = np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()])
        nodes, (src, dst) = np.unique(endpoints, return_inverse=True)
        yield pa.record_batch(
            {"src": nodes, "dst": nodes[union_groups(np.arange(len(nodes)), src, dst)]}
        )


def _compute_overlaps(
    passage_lists: pa.Array, weight_lists: pa.Array, other_lists: pa.Array
) -> tuple:
    overlaps = []
    for row in zip(passage_lists, weight_lists, other_lists):
        passages, weights, other_passages = (scalar.values.to_numpy() for scalar in row)
        overlaps.append(weights[np.isin(passages, other_passages)].sum())
    return (overlaps,)
