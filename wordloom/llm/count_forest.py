"""Self-joins over many count-vector R-trees of arbitrary size.

Each tree's points are sorted and split into pages. Spark builds and traverses the levels above the
pages to find the page pairs to compare. Tasks then traverse the levels within those pages.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.count_boxes import Boxes, PackedRTrees
from wordloom.plans.lineage import materialize, collect_aggregates
from wordloom.plans.ranking import number_rows_within_groups, assign_range_slices, top_k
from wordloom.plans.sizing import compact, repartition_by_keys, get_shuffle_partitions

UPPER_FANOUT = 32
POINTS_PER_TASK = 2**15
# The initial pass compares each point with the others in two overlapping windows of this size.
NEARBY_POINTS = 32
PAIR_COLUMNS = ["component", "id", "other_id", "other_component"]
CANDIDATE_SCHEMA = (
    f"{' long, '.join(PAIR_COLUMNS)} long, doubt double, tree long, place long"
)


class CountForest:
    """R-trees over points (tree, id, counts, size, reach, component), each packed in sort order.

    Searches return candidate pairs (component, id, other_id, other_component): two points from the
    same tree but different components whose sum of element-wise minimum counts allows a similarity
    of `percent`. `id` is the point that sorts later. The `region` column identifies a bounded
    range of positions within the pair's tree.
    """

    def __init__(self, points: DataFrame, order: list[Column | str], percent: int):
        numbered = number_rows_within_groups(
            assign_range_slices(points, ["tree", *order]), ["tree"], order, "place"
        )
        point_columns = "tree", "id", "counts", "size", "reach", "component"
        self._points = compact(
            numbered.select(*point_columns, (F.col("place") - 1).alias("place"))
        )
        self._percent = percent
        self.n_points, self._last_place, self._n_groups = collect_aggregates(
            self._points,
            n=F.count("*"),
            last=F.max("place"),
            width=F.max(F.size("counts")),
        )

    def nearby_candidates(self, limit: int) -> DataFrame:
        """Return each component's top candidates among its sort-order neighbours, in linear time."""
        position = F.col("place")
        stride = NEARBY_POINTS // 2
        window_ids = F.array(_int_div(position, stride), _int_div(position, stride) - 1)
        windowed = self._points.withColumn("page", F.explode(window_ids)).filter(
            F.col("page") >= 0
        )
        return self._search(_with_self_pair(windowed), 2 * self.n_points, limit)

    def candidates(self, page_points: int, limit: int | None = None) -> DataFrame:
        """Return all candidate pairs, or the top `limit` per component with their `rank`."""
        paged = self._points.withColumn("page", _int_div(F.col("place"), page_points))
        pair_points = _with_self_pair(paged)
        n_rows = self.n_points
        if self.n_points and self._last_place >= page_points:
            page_pairs = self._page_pairs(paged, self._last_place // page_points)
            # Join on position rather than page to avoid skew when a page is in many pairs.
            page_starts = [F.col(page) * page_points for page in "ab"]
            positions = F.concat(
                *(F.sequence(start, start + page_points - 1) for start in page_starts)
            )
            pair_positions = page_pairs.withColumn("place", F.explode(positions))
            pair_points = pair_points.unionByName(
                pair_positions.join(paged.hint("merge"), ["tree", "place"])
            )
            n_rows += 2 * page_points * page_pairs.count()
        return self._search(pair_points, n_rows, limit)

    def _page_pairs(self, paged: DataFrame, last_page: int) -> DataFrame:
        """Return pairs of distinct pages (tree, a, b) whose bounding boxes may match at every level."""
        component_bounds = {
            "first_component": F.col("component"),
            "last_component": F.col("component"),
        }
        levels = [self._enclose(paged.withColumns(component_bounds), F.col("page"))]
        while last_page >= UPPER_FANOUT ** len(levels):
            levels.append(
                self._enclose(levels[-1], _int_div(F.col("node"), UPPER_FANOUT))
            )

        pairs = (
            levels[0]
            .filter(F.col("node") == 1)
            .selectExpr("tree", "0L AS a", "0L AS b")
        )
        for boxes in reversed(levels):
            for side in "ab":
                first_child = F.col(side) * UPPER_FANOUT
                children = F.explode(
                    F.sequence(first_child, first_child + UPPER_FANOUT - 1)
                )
                box = F.struct(*boxes.columns).alias(f"{side}_box")
                side_boxes = boxes.select("tree", F.col("node").alias(side), box).hint(
                    "merge"
                )
                pairs = pairs.withColumn(side, children).join(
                    side_boxes, ["tree", side]
                )
            may_match = _boxes_may_match(F.col("a_box"), F.col("b_box"), self._percent)
            pairs = pairs.filter((F.col("a") <= F.col("b")) & may_match).select(
                "tree", "a", "b"
            )
        return materialize(
            repartition_by_keys(pairs.filter(F.col("a") < F.col("b")), "tree", "a", "b")
        )

    def _enclose(self, boxes: DataFrame, parent: Column) -> DataFrame:
        max_counts = F.array(
            *(F.max(F.col("counts")[group]) for group in range(self._n_groups))
        )
        lower_bounds = [F.min(name).alias(name) for name in ("size", "first_component")]
        upper_bounds = [F.max(name).alias(name) for name in ("reach", "last_component")]
        by_parent = boxes.groupBy("tree", parent.alias("node"))
        return compact(
            by_parent.agg(max_counts.alias("counts"), *lower_bounds, *upper_bounds)
        )

    def _search(
        self, pair_points: DataFrame, n_rows: int, limit: int | None
    ) -> DataFrame:
        n_tasks = max(
            get_shuffle_partitions(pair_points.sparkSession),
            math.ceil(n_rows / POINTS_PER_TASK),
        )
        bucketed = pair_points.withColumn(
            "task", F.pmod(F.xxhash64("tree", "a", "b"), F.lit(n_tasks))
        )
        by_task = repartition_by_keys(bucketed, "task").groupBy("task")
        percent = self._percent
        pairs = by_task.applyInArrow(
            lambda table: join_pages(table, percent, limit), CANDIDATE_SCHEMA
        )
        region = F.xxhash64("tree", _int_div(F.col("place"), POINTS_PER_TASK))
        pairs = pairs.groupBy(*PAIR_COLUMNS, "doubt").agg(F.min(region).alias("region"))
        if limit:
            pairs = top_k(pairs, ["component"], ["doubt", "id", "other_id"], limit)
        return compact(pairs.drop("doubt"))


def join_pages(pair_points: pa.Table, percent: int, limit: int | None) -> pa.Table:
    """Return the candidate pairs within and between the pages assigned to one task."""
    pair_points = pair_points.sort_by(
        [(name, "ascending") for name in ("tree", "a", "b", "page")]
    )
    tree, a, b, page, position, ids, size, reach, component = (
        pair_points[name].to_numpy()
        for name in (
            "tree",
            "a",
            "b",
            "page",
            "place",
            "id",
            "size",
            "reach",
            "component",
        )
    )
    counts = (
        pair_points["counts"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(pair_points), -1)
    )
    page_starts = _run_starts(np.stack([tree, a, b, page]))
    trees = PackedRTrees(Boxes(counts, size, reach, component, component), page_starts)
    left_pages = np.flatnonzero((page == a)[page_starts])

    def select_top_pairs(
        later: np.ndarray, earlier: np.ndarray, dissimilarity: np.ndarray
    ) -> tuple:
        order = np.lexsort([ids[earlier], ids[later], dissimilarity, component[later]])
        order = order[_run_starts(np.stack([ids[later[order]], ids[earlier[order]]]))]
        if limit:
            sorted_components = component[later[order]]
            order = order[
                np.arange(len(order))
                - sorted_components.searchsorted(sorted_components)
                < limit
            ]
        return later[order], earlier[order], dissimilarity[order]

    chunks = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    n_buffered = 0
    for left, right, overlap in trees.join(
        left_pages, left_pages + (a != b)[page_starts][left_pages], percent
    ):
        later, earlier = np.where(
            position[left] > position[right], [left, right], [right, left]
        )
        chunks.append(
            select_top_pairs(later, earlier, (size[left] + size[right]) / overlap)
        )
        n_buffered += len(chunks[-1][0])
        if n_buffered > POINTS_PER_TASK + len(chunks[0][0]):
            chunks = [select_top_pairs(*map(np.concatenate, zip(*chunks)))]
            n_buffered = 0
    later, earlier, dissimilarity = select_top_pairs(*map(np.concatenate, zip(*chunks)))
    pair_arrays = [component[later], ids[later], ids[earlier], component[earlier]]
    return pa.table(
        [*pair_arrays, dissimilarity, tree[later], position[later]],
        [*PAIR_COLUMNS, "doubt", "tree", "place"],
    )


def _boxes_may_match(a: Column, b: Column, percent: int) -> Column:
    """Build the pruning predicate of `Boxes.survivors` for the levels that Spark traverses."""
    minima = F.zip_with(a["counts"], b["counts"], lambda x, y: F.least(x, y))
    overlap = F.aggregate(minima, F.lit(0).cast("long"), lambda acc, x: acc + x)
    min_component = F.least(a["first_component"], b["first_component"])
    return (
        (min_component < F.greatest(a["last_component"], b["last_component"]))
        & (a["size"] <= b["reach"])
        & (b["size"] <= a["reach"])
        & ((100 + percent) * overlap >= percent * (a["size"] + b["size"]))
    )


def _with_self_pair(paged: DataFrame) -> DataFrame:
    return paged.withColumns({"a": F.col("page"), "b": F.col("page")})


def _int_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical columns in `keys`."""
    is_run_start = np.ones(keys.shape[1], bool)
    is_run_start[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    return np.flatnonzero(is_run_start)
