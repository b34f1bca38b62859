"""URL filtering by the empirical-Bayes reputation of hosts.

The share of bad pages follows a hierarchical beta-binomial model: a host's share is distributed
around that of its registered domain, a domain's around its suffix's, and a suffix's around the
whole crawl's. The dispersion at each level is estimated from the labels. A host with few labels is
therefore shrunk towards its parent's estimate, while one with many is scored on its own pages.

Only built-in Spark functions are used; no Python runs on the executors.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.arrays import let
from wordloom.llm.domains import default_suffix_rules, with_domains
from wordloom.llm.frames import nest_columns, unnest_columns
from wordloom.llm.urls import normalize_host, extract_host, extract_path
from wordloom.plans.joins import lookup_join
from wordloom.plans.lineage import materialize, collect_aggregates

ALLOW, BLOCK = "allow", "block"
LEVELS = ("suffix", "domain", "host")
# Prior strength is a pseudo-count: the number of pages that the prior is equivalent to.
WEAKEST_PRIOR = 1.0
USUAL_PRIOR = 20.0
STRONGEST_PRIOR = 1000.0
# Grid for numerical integration of the posterior.
GRID_CELLS, GRID_STEP = 200, 0.1


class UrlRule(NamedTuple):
    """A fixed verdict for a host and its subdomains, on paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffix_rules: DataFrame | None = None,
) -> DataFrame:
    """Add host, path, rule, verdict, bad_share and bad_share_bound to rows with a `url`.

    `outcomes` holds labelled pages as (url, bad). A page is blocked if its host's share of bad
    pages exceeds `max_bad_share` with the given confidence. Rules override this: the longest match
    applies, with ties going to the first. `host` is returned as written in the URL, but variants
    with a user, a port or a trailing dot share one reputation. For `suffix_rules`, see
    `host_reputations`.

    Every row is returned, including duplicates, and empty input gives empty output. URLs may be of
    any length; those that are null or lack "://" share the empty host. Without any labels, all
    hosts keep a weak prior centred on 0.5 and are allowed.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"the verdict of a rule must be {ALLOW!r} or {BLOCK!r}")
    unlabelled = pages.select("url", F.lit(None).cast("boolean").alias("bad"))
    all_urls = outcomes.select("url", "bad").union(unlabelled)
    reputations = host_reputations(all_urls, confidence, suffix_rules)
    scored = lookup_join(
        nest_columns(
            pages,
            host=extract_host("url"),
            path=extract_path("url"),
            site=normalize_host(extract_host("url")),
        ),
        reputations.select(
            F.col("host").alias("site"), "n_pages", "bad_share", "bad_share_bound"
        ),
        ["site"],
        load="n_pages",
    ).withColumn("rule", _first_matching_rule(rules))
    reputation_verdict = F.when(
        F.col("bad_share_bound") > max_bad_share, BLOCK
    ).otherwise(ALLOW)
    return unnest_columns(
        scored,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule.name"),
        verdict=F.coalesce("rule.verdict", reputation_verdict),
        bad_share=F.col("bad_share"),
        bad_share_bound=F.col("bad_share_bound"),
    )


def host_reputations(
    outcomes: DataFrame, confidence: float = 0.95, suffix_rules: DataFrame | None = None
) -> DataFrame:
    """Compute the Beta(alpha, beta) posterior of each host's share of bad pages from (url, bad) rows.

    Returns suffix, domain, host, n_pages, n_labelled, n_bad, alpha, beta, the posterior mean
    bad_share and its lower credible bound bad_share_bound at the given confidence. A null `bad`
    counts as unlabelled, but its host is still scored. `suffix_rules` is a table (rule) of public
    suffixes, as returned by `read_suffix_rules`; by default, only the most common are recognised.
    """
    if not 0.5 <= confidence < 1:
        raise ValueError(
            f"confidence must be at least 0.5 and below 1, not {confidence!r}"
        )
    hosts = outcomes.groupBy(normalize_host(extract_host("url")).alias("host")).agg(
        F.count("*").alias("n_pages"),
        F.count("bad").alias("n_labelled"),
        F.count_if("bad").alias("n_bad"),
    )
    if suffix_rules is None:
        suffix_rules = default_suffix_rules(outcomes.sparkSession)
    hosts = with_domains(materialize(hosts), suffix_rules)
    alpha, beta = F.col("alpha"), F.col("beta")
    return _with_posteriors(hosts, LEVELS).withColumns(
        {
            "bad_share": alpha / (alpha + beta),
            "bad_share_bound": beta_lower_bound(alpha, beta, confidence),
        }
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the (1 - confidence) quantile of a Beta(alpha, beta) distribution.

    Spark has no beta quantile function, so the density is integrated over a log-odds grid. Cells
    are narrow at the mode and widen outward, which handles both sharp peaks and long tails.
    """
    mode = F.ln(alpha / beta)
    scale = F.least(F.sqrt(1 / alpha + 1 / beta), F.lit(2.0))

    def grid_offset(cell: Column) -> Column:
        return (cell - GRID_CELLS / 2) * GRID_STEP

    def log_odds(cell: Column) -> Column:
        return mode + scale * F.sinh(grid_offset(cell))

    def log_density(logit: Column) -> Column:
        return alpha * logit - (alpha + beta) * _softplus(logit)

    def cell_mass(cell: Column) -> Column:
        midpoint = cell + 0.5
        return F.exp(log_density(log_odds(midpoint)) - log_density(mode)) * F.cosh(
            grid_offset(midpoint)
        )

    def accumulate_cell(acc: Column, mass: Column) -> Column:
        fraction = (
            F.when(acc.due >= mass, 1.0)
            .when(acc.due > 0, acc.due / mass)
            .otherwise(0.0)
        )
        return F.struct(
            (acc.due - mass).alias("due"), (acc.cells + fraction).alias("cells")
        )

    def find_quantile_cell(masses: Column) -> Column:
        tail_mass = (1 - confidence) * F.aggregate(
            masses, F.lit(0.0), lambda acc, x: acc + x
        )
        initial = F.struct(tail_mass.alias("due"), F.lit(0.0).alias("cells"))
        return F.aggregate(masses, initial, accumulate_cell).cells

    quantile_cell = let(
        F.transform(F.sequence(F.lit(0), F.lit(GRID_CELLS - 1)), cell_mass),
        find_quantile_cell,
    )
    return let(log_odds(quantile_cell), lambda logit: F.exp(-_softplus(-logit)))


def _softplus(x: Column) -> Column:
    return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))


def _with_posteriors(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add alpha and beta to one hierarchy level, aggregating counts up and propagating priors down."""
    nodes = materialize(nodes)
    parent_keys = list(keys[:-1])
    strength = _estimate_prior_strength(nodes, parent_keys)
    n, n_bad = F.col("n_labelled"), F.col("n_bad")
    # Pages of one node are correlated, so its effective sample size for the parent is bounded.
    # This keeps one huge spam host from dominating the prior of its siblings.
    discount = (strength + 1) / (strength + F.greatest(n, F.lit(1)))
    parents = nodes.groupBy(*parent_keys).agg(
        F.sum(discount * n).alias("n_labelled"), F.sum(discount * n_bad).alias("n_bad")
    )
    if parent_keys:
        priors = _with_posteriors(parents, parent_keys).select(
            *parent_keys, "alpha", "beta"
        )
        with_priors = lookup_join(nodes, priors, parent_keys)
    else:
        totals = parents.fillna(0.0).first()
        n_good = totals.n_labelled - totals.n_bad
        with_priors = nodes.withColumns(
            {"alpha": F.lit(1 + totals.n_bad), "beta": F.lit(1 + n_good)}
        )

    # Leave-one-out: subtract the node's own pages from its prior to avoid double counting.
    leave_one_out_count = F.col("alpha") + F.col("beta") - discount * n
    prior_mean = (F.col("alpha") - discount * n_bad) / leave_one_out_count
    prior_mean = F.least(F.greatest(prior_mean, F.lit(1e-9)), F.lit(1 - 1e-9))
    prior_weight = strength * leave_one_out_count / (strength + leave_one_out_count + 1)
    return with_priors.select(
        *nodes.columns,
        (prior_weight * prior_mean + n_bad).alias("alpha"),
        (prior_weight * (1 - prior_mean) + (n - n_bad)).alias("beta"),
    )


def _estimate_prior_strength(nodes: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate a level's prior strength by the method of moments.

    The estimate is the ratio of within-node variance to between-sibling variance.
    """
    n = F.col("n_labelled").cast("double")
    # Cap the weights so that the largest node does not dominate the estimate.
    share = F.col("n_bad") / n
    w = F.least(n, F.lit(USUAL_PRIOR))
    by_parent = nodes.filter(n > 0).groupBy(*parent_keys)
    sums_of_squares = by_parent.agg(
        F.sum(w * share * (1 - share)).alias("within"),
        F.sum(w * (1 - 1 / n)).alias("within_freedom"),
        (F.sum(w * share * share) - F.sum(w * share) ** 2 / F.sum(w)).alias("among"),
        (F.sum(w / n) - F.sum(w * w / n) / F.sum(w)).alias("among_noise"),
        (F.sum(w) - F.sum(w * w) / F.sum(w)).alias("among_freedom"),
    ).drop(*parent_keys)
    totals = collect_aggregates(
        sums_of_squares,
        **{c: F.coalesce(F.sum(c), F.lit(0)) for c in sums_of_squares.columns},
    )
    if totals.within_freedom < 1 or totals.among_freedom < 1:
        return USUAL_PRIOR
    within_variance = totals.within / totals.within_freedom
    between_variance = (
        totals.among - within_variance * totals.among_noise
    ) / totals.among_freedom
    if between_variance <= 0:
        return STRONGEST_PRIOR
    return min(max(within_variance / between_variance, WEAKEST_PRIOR), STRONGEST_PRIOR)


def _first_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host = F.concat(F.lit("."), "host")
    path = F.col("path")
    matches = [
        F.when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
