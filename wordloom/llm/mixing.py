"""Corpus sampling that matches target token shares along several margins at once.

Tokens are summed per cell (e.g. source, language and topic) in a single aggregation. Iterative
proportional fitting, or raking (Deming and Stephan, 1940), then finds one factor per class of each
margin. A document's sampling probability is the product of its factors, capped at 1. Documents are
not shuffled unless a margin has too many classes to broadcast.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.frames import nest_columns, unnest_columns
from wordloom.plans.joins import LookupTable, lookup_join
from wordloom.plans.lineage import materialize, collect_aggregates
from wordloom.plans.sizing import measure_bytes

log = logging.getLogger(__name__)

# Cell tables up to this size are raked on the driver; larger ones use the same algorithm in Spark.
MAX_IN_MEMORY_BYTES = 32 * 2**20
# Factors for up to this many classes are inlined as literals; more are joined to the documents.
MAX_INLINED_CLASSES = 1000
TOLERANCE = 1e-7
TARGET_TOLERANCE = 1e-9
UNDERFLOW = 1e-200
# A sweep is slow if more than SLOW_SWEEP of the gap remains. Its update is then extrapolated by a
# factor of at most LONGEST_LEAP.
SLOW_SWEEP, LONGEST_LEAP = 0.3, 32
# Margins are assumed to conflict if a sweep plus extrapolation cuts the gap by less than this share.
MIN_PROGRESS = 0.02
GAP_WARNING_THRESHOLD = 0.001
# Class keys are values with this prefix. That reserves the empty key for null, which never joins.
KEY_PREFIX = "="
CLASS_SCHEMA = (
    "key string, n_documents bigint, log_factor double, target double, expected double"
)


@dataclass(frozen=True)
class Margin:
    """The target distribution over the values of one column.

    `weights` sets relative shares explicitly; unlisted values and null share the weight `others`.
    Without `weights`, each value is weighted by its current share raised to `exponent`, which
    flattens the distribution; null and every value, however rare, then form separate classes.
    """

    column: str
    weights: Mapping[str, float] | None = None
    others: float = 0.0
    exponent: float = 0.7

    def __post_init__(self):
        if min(self.others, self.exponent, *(self.weights or {}).values()) < 0:
            raise ValueError("weights and exponents must not be negative")


@dataclass(frozen=True)
class RakedMargin:
    """A fitted margin, with one row in `classes` (see CLASS_SCHEMA) per observed class.

    `gap` is the share of the budget that would have to move between classes to meet the targets.
    """

    margin: Margin
    classes: DataFrame
    gap: float


def mix(
    documents: DataFrame, margins: Sequence[Margin], budget: float, seed: int = 0
) -> DataFrame:
    """Sample about the fraction `budget` of the total `n_tokens`, matching the target margins.

    See `calibrate` and `sample`.
    """
    return sample(documents, calibrate(documents, margins, budget), seed)


def calibrate(
    documents: DataFrame, margins: Sequence[Margin], budget: float
) -> list[RakedMargin]:
    """Fit sampling factors so the fraction `budget` of the total `n_tokens` matches the margins.

    Sampling is without replacement, so a class with fewer tokens than its target is kept in full
    and the other classes cover the shortfall. If margins conflict, the last one takes precedence;
    the gaps are returned and logged as warnings. Null and negative token counts are treated as 0,
    and documents are never truncated, regardless of length.
    """
    if not margins or not 0 < budget <= 1:
        raise ValueError("mixing needs a margin, and a budget above 0 and at most 1")
    by_name = {f"margin_{i}": margin for i, margin in enumerate(margins)}
    keys = [_class_key(margin).alias(name) for name, margin in by_name.items()]
    token_sum = F.sum(F.greatest("n_tokens", F.lit(0))).cast("double").alias("tokens")
    cells = materialize(
        documents.groupBy(*keys).agg(token_sum, F.count("*").alias("n_documents"))
    )
    fit = (
        _fit_in_memory if measure_bytes(cells) <= MAX_IN_MEMORY_BYTES else _fit_in_spark
    )
    token_budget = budget * (
        collect_aggregates(cells, tokens=F.sum("tokens")).tokens or 0
    )
    raked = []
    for margin, classes in zip(margins, fit(cells, by_name, token_budget)):
        raked.append(RakedMargin(margin, classes, _margin_gap(classes, token_budget)))
        if raked[-1].gap > GAP_WARNING_THRESHOLD:
            message = (
                "the margins conflict: %.1f%% of the tokens miss the targets for %s"
            )
            log.warning(message, 100 * raked[-1].gap, margin.column)
    return raked


def sample(
    documents: DataFrame, margins: Sequence[RakedMargin], seed: int = 0
) -> DataFrame:
    """Sample documents by their calibrated probability, which is added as `keep_probability`.

    The random draw depends only on `doc_id` and the seed, so reruns and retries are deterministic.
    Rows with the same id, including null, get the same draw. Empty input returns no rows.
    """
    keys = {f"margin_{i}": _class_key(raked.margin) for i, raked in enumerate(margins)}
    df = nest_columns(documents, log_product=F.lit(0.0), **keys)
    for name, raked in zip(keys, margins):
        df = _with_log_factor(df.withColumnRenamed(name, "key"), raked.classes)
        log_factor = F.coalesce("log_factor", _initial_log_factor(raked.margin, "key"))
        df = df.withColumn("log_product", F.col("log_product") + log_factor)
        df = df.drop("key", "log_factor")
    uniform_draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / float(
        2**53
    )
    scored = unnest_columns(
        df, keep_probability=_sampling_probability(F.col("log_product"))
    )
    return scored.filter(uniform_draw < F.col("keep_probability"))


def _class_key(margin: Margin) -> Column:
    value = F.col(margin.column).cast("string")
    has_own_key = (
        value.isNotNull()
        if margin.weights is None
        else value.isin(list(margin.weights))
    )
    return F.when(has_own_key, F.concat(F.lit(KEY_PREFIX), value)).otherwise("")


def _explicit_weights(margin: Margin) -> dict[str, float]:
    return {"": margin.others} | {
        KEY_PREFIX + value: w for value, w in margin.weights.items()
    }


def _lookup_in_literal_map(mapping: Mapping[str, float], key_col: str) -> Column:
    """Look up the column `key_col` in `mapping`, returning null for missing keys."""
    position = F.array_position(
        F.lit(list(mapping)).cast("array<string>"), F.col(key_col)
    )
    return F.get(
        F.lit(np.array(list(mapping.values()), float)), position.cast("int") - 1
    )


def _with_log_factor(df: DataFrame, classes: DataFrame) -> DataFrame:
    if classes.count() <= MAX_INLINED_CLASSES:
        factors = dict(classes.select("key", "log_factor").collect())
        return df.withColumn("log_factor", _lookup_in_literal_map(factors, "key"))
    lookup = classes.select("key", "log_factor", "n_documents")
    return lookup_join(df, lookup, ["key"], "left", load="n_documents").drop(
        "n_documents"
    )


def _initial_log_factor(margin: Margin, key_col: str) -> Column:
    """Return the initial log factor: 0, or -inf for a class with zero weight."""
    if margin.weights is None:
        return F.lit(0.0)
    return F.when(
        _lookup_in_literal_map(_explicit_weights(margin), key_col) > 0, 0.0
    ).otherwise(-np.inf)


def _sampling_probability(log_product: Column) -> Column:
    return F.exp(F.least(log_product, F.lit(0.0)))


def _margin_gap(classes: DataFrame, budget: float) -> float:
    abs_error = collect_aggregates(
        classes, tokens=F.sum(F.abs(F.col("expected") - F.col("target")))
    ).tokens
    return abs_error / 2 / budget if abs_error else 0.0


def _rake[State](
    sweep: Callable[[State, float], tuple[float, State]], state: State
) -> State:
    """Run sweeps until the margins converge or the gap stops shrinking.

    A sweep applies the given multiple of the previous update, fits each margin in turn, and returns
    the remaining gap. When convergence is slow, extrapolation to the limit of the updates'
    geometric series is tried. Every iteration either shrinks the gap by a minimum fraction or is
    the last, which guarantees termination.
    """
    gap, state = sweep(state, 0.0)
    while gap > TOLERANCE:
        previous_gap = gap
        gap, state = sweep(state, 0.0)
        if gap > SLOW_SWEEP * previous_gap:
            extrapolation = gap / max(previous_gap - gap, gap / LONGEST_LEAP)
            gap, state = min(
                (gap, state), sweep(state, extrapolation), key=itemgetter(0)
            )
        if gap > (1 - MIN_PROGRESS) * previous_gap:
            break
    return state


def _fit_in_memory(
    cells: DataFrame, margins: Mapping[str, Margin], budget: float
) -> list[DataFrame]:
    """Return a CLASS_SCHEMA table per margin, for cells small enough to collect to the driver."""
    table = cells.toArrow().sort_by([(name, "ascending") for name in margins])
    tokens = table["tokens"].to_numpy()
    n_documents = table["n_documents"].to_numpy()
    encoded = [table[name].combine_chunks().dictionary_encode() for name in margins]
    keys = [e.dictionary for e in encoded]
    classes = [e.indices.to_numpy() for e in encoded]

    targets, log_factors = [], []
    for margin, class_keys, class_ids in zip(margins.values(), keys, classes):
        available = _sum_tokens_by_class(class_ids, tokens, len(class_keys))
        if margin.weights is None:
            weights = available**margin.exponent
            log_factors.append(np.zeros(len(class_keys)))
        else:
            weights = np.array(
                list(map(_explicit_weights(margin).get, class_keys.to_pylist())), float
            )
            log_factors.append(np.where(weights > 0, 0, -np.inf))
        targets.append(_allocate_targets(weights, available, budget))

    def compute_expected_tokens(factors: Sequence[np.ndarray]) -> np.ndarray:
        return tokens * np.exp(
            np.minimum(sum(f[c] for f, c in zip(factors, classes)), 0)
        )

    def sweep(state: tuple[list, list], leap: float) -> tuple[float, tuple[list, list]]:
        factors = [factor + leap * delta for factor, delta in zip(*state)]
        deltas = [np.zeros(len(factor)) for factor in factors]
        log_products = sum(
            factor[class_ids] for factor, class_ids in zip(factors, classes)
        )
        for factor, delta, class_ids, target in zip(factors, deltas, classes, targets):
            while (
                steps := _compute_newton_steps(log_products, tokens, class_ids, target)
            ).any():
                factor += steps
                delta += steps
                log_products += steps[class_ids]
        expected = compute_expected_tokens(factors)
        abs_error = sum(
            np.abs(_sum_tokens_by_class(c, expected, len(t)) - t).sum()
            for c, t in zip(classes, targets)
        )
        return abs_error / 2 / (budget or 1), (factors, deltas)

    log_factors, _ = _rake(sweep, (log_factors, [0.0] * len(margins)))
    expected = compute_expected_tokens(log_factors)

    fitted = []
    for class_keys, class_ids, factors, target in zip(
        keys, classes, log_factors, targets
    ):
        columns = {
            "key": class_keys,
            "n_documents": _sum_tokens_by_class(
                class_ids, n_documents, len(class_keys)
            ).astype(np.int64),
            "log_factor": factors,
            "target": target,
            "expected": _sum_tokens_by_class(class_ids, expected, len(class_keys)),
        }
        fitted.append(
            cells.sparkSession.createDataFrame(pa.table(columns), CLASS_SCHEMA)
        )
    return fitted


def _sum_tokens_by_class(
    class_ids: np.ndarray, tokens: np.ndarray, n_classes: int
) -> np.ndarray:
    return np.bincount(class_ids, tokens, n_classes).astype(float)


def _allocate_targets(
    weights: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate the budget in proportion to weight, capping each class at its available tokens."""
    capped = available == 0
    while (uncapped_weight := weights[~capped].sum()) > 0:
        shares = weights * (budget - available[capped].sum()) / uncapped_weight
        over_capacity = ~capped & (shares > available)
        if not over_capacity.any():
            return np.where(capped, available, shares)
        capped |= over_capacity
    return np.where(capped, available, 0.0)


def _compute_newton_steps(
    log_products: np.ndarray,
    tokens: np.ndarray,
    class_ids: np.ndarray,
    target: np.ndarray,
) -> np.ndarray:
    """Return the update to each class's log factor; 0 if it meets its target or is fully sampled.

    The Newton step scales the uncapped cells (probability below 1) to cover the shortfall of the
    capped ones. If the capped cells alone exceed the target, or the uncapped ones underflow, the
    iteration restarts from below the target.
    """
    n_classes = len(target)
    is_uncapped = (log_products < 0) & (tokens > 0)
    available = _sum_tokens_by_class(class_ids, tokens, n_classes)
    capped = _sum_tokens_by_class(class_ids, tokens * ~is_uncapped, n_classes)
    uncapped = _sum_tokens_by_class(
        class_ids, tokens * is_uncapped * np.exp(np.minimum(log_products, 0)), n_classes
    )
    max_log, max_uncapped_log = np.full((2, n_classes), -np.inf)
    np.maximum.at(max_log, class_ids, log_products)
    np.maximum.at(max_uncapped_log, class_ids[is_uncapped], log_products[is_uncapped])
    is_converged = np.abs(capped + uncapped - target) <= TARGET_TOLERANCE * target
    with np.errstate(all="ignore"):
        cases = [
            (is_converged, 0.0),
            (target <= capped, np.log(target / available) - max_log),
            (uncapped > UNDERFLOW, np.log((target - capped) / uncapped)),
            (
                max_uncapped_log > -np.inf,
                np.log((target - capped) / available) - max_uncapped_log,
            ),
        ]
    return np.select(*zip(*cases), 0.0)


def _fit_in_spark(
    cells: DataFrame, margins: Mapping[str, Margin], budget: float
) -> list[DataFrame]:
    """Return a CLASS_SCHEMA table per margin, for any number of cells. Only sums are collected."""
    for name, margin in margins.items():
        initial = {
            f"{name}_factor": _initial_log_factor(margin, name),
            f"{name}_move": F.lit(0.0),
        }
        cells = materialize(
            _with_target(cells, name, margin, budget).withColumns(initial)
        )
    cells = _rake(partial(_sweep_in_spark, list(margins), budget), cells)
    return [
        materialize(
            cells.groupBy(F.col(name).alias("key")).agg(
                F.sum("n_documents").alias("n_documents"),
                F.max(f"{name}_factor").alias("log_factor"),
                F.max(f"{name}_target").alias("target"),
                F.sum(
                    _sampling_probability(F.col("log_product")) * F.col("tokens")
                ).alias("expected"),
            )
        )
        for name in margins
    ]


def _with_target(
    cells: DataFrame, name: str, margin: Margin, budget: float
) -> DataFrame:
    """Add the target of each cell's class, allocated as in `_allocate_targets`."""
    available = F.col("available")
    weight = F.col("weight")
    if margin.weights is None:
        weights = available**margin.exponent
    else:
        weights = _lookup_in_literal_map(_explicit_weights(margin), name)
    aggregates = F.sum("tokens").alias("available"), F.count("*").alias("n_cells")
    classes = materialize(
        cells.groupBy(name).agg(*aggregates).withColumn("weight", weights)
    )

    tokens_per_weight = 0.0
    while True:
        is_capped = available <= weight * tokens_per_weight
        capped_tokens, uncapped_weight = collect_aggregates(
            classes,
            taken=F.sum(F.when(is_capped, available).otherwise(0.0)),
            open_weight=F.sum(F.when(~is_capped, weight)),
        )
        if (
            not uncapped_weight
            or (budget - capped_tokens) / uncapped_weight <= tokens_per_weight
        ):
            break
        tokens_per_weight = (budget - capped_tokens) / uncapped_weight
    target = F.least(available, weight * tokens_per_weight).alias(f"{name}_target")
    targets = classes.select(name, "n_cells", target)
    return lookup_join(cells, targets, [name], load="n_cells").drop("n_cells")


def _sweep_in_spark(
    names: Sequence[str], budget: float, cells: DataFrame, leap: float
) -> tuple[float, DataFrame]:
    """Run one sweep over cells with per-class log factors, adding their sum as `log_product`."""
    factors = {
        f"{n}_factor": F.col(f"{n}_factor") + leap * F.col(f"{n}_move") for n in names
    }
    zero_deltas = {f"{name}_move": F.lit(0.0) for name in names}
    cells = cells.withColumns(
        {**factors, **zero_deltas, "log_product": sum(factors.values())}
    )
    for name in names:
        update_cols = f"{name}_factor", f"{name}_move", "log_product"
        updates = {column: F.col(column) + F.col("step") for column in update_cols}
        while steps := _compute_newton_steps_in_spark(cells, name):
            cells = materialize(
                steps.onto(cells).withColumns(updates).select(cells.columns)
            )

    expected = (_sampling_probability(F.col("log_product")) * F.col("tokens")).alias(
        "kept"
    )
    margin_structs = [
        F.struct(
            F.concat(F.lit(name), name).alias("key"),
            F.col(f"{name}_target").alias("target"),
        )
        for name in names
    ]
    classes = cells.select(expected, F.inline(F.array(*margin_structs))).groupBy(
        "key", "target"
    )
    return _margin_gap(classes.agg(F.sum("kept").alias("expected")), budget), cells


def _compute_newton_steps_in_spark(cells: DataFrame, name: str) -> LookupTable | None:
    """Return each class's `step`, as in `_compute_newton_steps`, or None if all steps are 0."""
    log_product = F.col("log_product")
    tokens = F.col("tokens")
    target = F.max(f"{name}_target")
    available = F.sum(tokens)
    is_uncapped = (log_product < 0) & (tokens > 0)
    capped = F.sum(F.when(is_uncapped, 0.0).otherwise(tokens))
    uncapped = F.sum(F.when(is_uncapped, tokens * F.exp(log_product)).otherwise(0.0))
    max_log = F.max(log_product)
    max_uncapped_log = F.max(F.when(is_uncapped, log_product))
    step = (
        F.when(F.abs(capped + uncapped - target) <= TARGET_TOLERANCE * target, 0.0)
        .when(target <= capped, F.log(target / available) - max_log)
        .when(uncapped > UNDERFLOW, F.log((target - capped) / uncapped))
        .when(
            max_uncapped_log > -np.inf,
            F.log((target - capped) / available) - max_uncapped_log,
        )
        .otherwise(0.0)
    )
    # A materialized cache reports its actual size. Checkpoints inherit size estimates, so otherwise
    # every join would square the estimate for the cells until the huge number stalls query planning.
    steps = (
        cells.groupBy(name)
        .agg(step.alias("step"), F.count("*").alias("n_cells"))
        .persist()
    )
    try:
        has_updates = collect_aggregates(steps, most=F.max(F.abs("step"))).most > 0
        return (
            LookupTable(steps.select("*"), [name], load="n_cells")
            if has_updates
            else None
        )
    finally:
        steps.unpersist()
