"""Extract the public suffix and registered domain of host names using a table of rules.

Rules use the Public Suffix List syntax: "co.uk", the wildcard "*.ck" and the exception
"!www.ck". Exceptions take precedence, followed by the longest matching rule. If no rule matches,
the last label is the suffix.
"""

from itertools import product
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import ascii_lower
from wordloom.plans.joins import LookupTable
from wordloom.plans.lineage import collect_aggregates

IP_ADDRESS_PATTERN = r"^(\d+(\.\d+){3}|\[.*\])\z"
# Labels that form a public suffix with a country code, as in co.uk or com.au.
SECOND_LEVEL_LABELS = ("ac", "co", "com", "edu", "go", "gov", "ne", "net", "or", "org")
# Large hosting services, whose subdomains belong to their customers.
HOSTING_SUFFIXES = (
    "appspot.com",
    "azurewebsites.net",
    "blogspot.com",
    "cloudfront.net",
    "github.io",
    "gitlab.io",
    "herokuapp.com",
    "netlify.app",
    "pages.dev",
    "readthedocs.io",
    "vercel.app",
)


def read_suffix_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read a file in Public Suffix List format into a DataFrame with one `rule` per row."""
    rule = F.regexp_extract("value", r"^\s*+(?!//)(\S+)", 1)
    return spark.read.text(path).select(rule.alias("rule")).filter(F.col("rule") != "")


def default_suffix_rules(spark: SparkSession) -> DataFrame:
    """Return a rough approximation of the full list, which changes too often to bundle."""
    suffix_parts = product(SECOND_LEVEL_LABELS, ".", ascii_lowercase, ascii_lowercase)
    return spark.createDataFrame(
        pa.table({"rule": [*map("".join, suffix_parts), *HOSTING_SUFFIXES]})
    )


def with_domains(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Prepend `suffix` and `domain` columns to a materialized DataFrame of distinct `host` names.

    An IP address is its own domain, with the suffix "ip". A host that is itself a public suffix is
    also its own domain.
    """
    rule = ascii_lower(F.col("rule"))
    is_exception = rule.startswith("!")
    by_suffix = rules.dropna(subset="rule").groupBy(
        F.regexp_replace(rule, r"^(!|\*\.)", "").alias("ending"),
        rule.startswith("*.").alias("is_wildcard"),
    )
    priority = F.struct(
        is_exception, (_count_labels(rule) - is_exception.cast("int")).alias("n_labels")
    )
    rule_lookup = LookupTable(by_suffix.agg(F.max(priority).alias("claim")), ["ending"])

    host = F.col("host")
    max_labels = (
        collect_aggregates(rule_lookup.table, n=F.max(_count_labels(F.col("ending")))).n
        or 1
    )
    lengths = F.sequence(F.lit(1), F.least(_count_labels(host), F.lit(max_labels)))
    candidate_suffixes = hosts.select(
        host, F.explode(F.transform(lengths, _last_labels)).alias("ending")
    )
    matches = rule_lookup.onto(candidate_suffixes).filter(
        ~F.col("is_wildcard") | (F.col("ending") != host)
    )
    best_matches = matches.groupBy(host).agg(
        F.max("claim")["n_labels"].alias("n_labels")
    )

    n_labels = F.coalesce("n_labels", F.lit(1))
    is_ip_address = host.rlike(IP_ADDRESS_PATTERN)
    return hosts.join(best_matches.hint("merge"), "host", "left").select(
        F.when(is_ip_address, "ip").otherwise(_last_labels(n_labels)).alias("suffix"),
        F.when(is_ip_address, host)
        .otherwise(_last_labels(n_labels + 1))
        .alias("domain"),
        *hosts.columns,
    )


def _count_labels(name: Column) -> Column:
    return F.size(F.split(name, r"\."))


def _last_labels(n_labels: Column) -> Column:
    return F.call_function("substring_index", F.col("host"), F.lit("."), -n_labels)
