"""Array aggregation helpers for summarising a document without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    Spark re-evaluates an expression inside a lambda for every element, which makes array
    operations quadratic on long texts. A value bound here is safe to use in lambdas.
    """
    return F.transform(F.array(value), body)[0]


def summarise_runs(
    sorted_array: Column,
    agg_func: Callable[[Column, Column, Column], Column],
    key: Callable[[Column], Column] = lambda item: item,
) -> Column:
    """Aggregate each run of equal keys in a sorted, null-free array into one element.

    `agg_func` receives the array, the run's 0-based start index and the run's length.
    """

    def aggregate_array(items: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            return ~key(F.get(items, index - 1)).eqNullSafe(key(F.get(items, index)))

        def aggregate_runs(bounds: Column) -> Column:
            ends = F.slice(bounds, 2, F.size(bounds))
            return F.transform(
                ends, lambda end, i: agg_func(items, bounds[i], end - bounds[i])
            )

        return let(
            F.filter(F.sequence(F.lit(0), F.size(items)), is_boundary), aggregate_runs
        )

    return let(sorted_array, aggregate_array)


def tally(values: Column, value_name: str, count_name: str) -> Column:
    """Return an array's distinct elements in ascending order, each with its occurrence count."""
    return summarise_runs(
        F.sort_array(values),
        lambda items, start, length: F.struct(
            items[start].alias(value_name), length.cast("long").alias(count_name)
        ),
    )


def pairs_at_distance(items: Column, distance: int = 1) -> Column:
    """Pair each element with the one `distance` positions later, as an array of structs."""
    n_pairs = F.greatest(F.size(items) - distance, F.lit(0))
    return F.arrays_zip(
        F.slice(items, 1, n_pairs), F.slice(items, distance + 1, n_pairs)
    )
