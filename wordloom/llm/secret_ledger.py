"""Incremental secret scanning across all versions of a collection of files.

The text of a file version is a blob, identified by its SHA-256. The ledger records which rule
versions each blob has been scanned with and where they matched. An update scans only the missing
(blob, rule version) pairs, so a blob shared by a million paths is scanned once, and changing a
rule reruns only that rule. The ledger stores offsets, never the secrets themselves.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.arrays import let
from wordloom.llm.frames import (
    PASSTHROUGH_COLUMN,
    carried,
    nest_columns,
    null_to_empty,
    unnest_columns,
    with_arrow_columns,
)
from wordloom.plans.joins import LookupTable, lookup_join
from wordloom.plans.lineage import materialize, collect_aggregates
from wordloom.plans.ranking import top_k
from wordloom.plans.sieve import BloomFilter
from wordloom.sources.load_store import LoadStore, Table

MATCHES_SCHEMA = (
    "matches array<struct<rule_version: string, start: bigint, end: bigint>>"
)
FINDINGS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
SPANS_SCHEMA = "stretches array<struct<start: int, end: int>>"
# Sentinel offset; no text can be longer than this.
END_OF_TEXT = 2**31 - 1
BLOCK_CHARS = 1024


class Rule(NamedTuple):
    """A regex rule: the leftmost non-overlapping matches whose `group` has at least `min_chars`."""

    kind: str
    pattern: str
    min_chars: int = 0
    group: int = 0

    @property
    def version(self) -> str:
        """A hash of the rule definition, which changes whenever the rule does."""
        return hashlib.sha256(json.dumps(self).encode()).hexdigest()[:16]

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield (start, end) for each full match, as 0-based, end-exclusive code point offsets."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.group] or "") >= self.min_chars:
                yield match.span()


# Assignments to credential-like names, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_chars=8,
        group=2,
    ),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
)
# Credentials with a well-known format.
SHAPE_RULES = (
    # Match through the END line or, if the key is truncated, through its last base64 line.
    Rule(
        "private_key",
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?)-----"
        r"(?:(?:(?!-----)[\s\S])*+-----END \1-----|(?:\s++[A-Za-z0-9+/=]{16,}+)*+)",
    ),
    Rule("forge_token", "gh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", "xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
)
DEFAULT_RULES = BASE_RULES + SHAPE_RULES


class BlobLedger:
    """A persistent record of scan results. Updates are atomic; only one writer may run at a time.

    All public methods take `files`, with one row per file version: a `text` column plus `keys`
    that identify its location, such as repository, commit and path. Keys may be null or
    duplicated. Null text is treated as empty, texts of any length are scanned in full, and an
    empty input gives an empty result.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[Rule] = DEFAULT_RULES
    ):
        if not rules:
            raise ValueError("a scan needs at least one rule")
        self.rules = {rule.version: rule for rule in rules}
        schema = f"blob binary, rule_versions array<string>, {MATCHES_SCHEMA}"
        self.store = LoadStore(
            spark, path, {"scans": Table(schema, merge=_merge_scans_by_blob)}
        )

    def update(self, files: DataFrame, keys: Sequence[str]) -> int:
        """Scan the (blob, rule version) pairs missing from the ledger and return their count."""
        hashed_df = files.select(
            _content_hash().alias("blob"),
            F.xxhash64(*keys).alias("place"),
            null_to_empty("text").alias("text"),
        )
        # Plan the work without the text column, then fetch each blob from one of its locations.
        # Unlike blob hashes, which can be skewed, locations distribute evenly across tasks.
        scanned_versions = F.coalesce("rule_versions", F.array())
        pending = LookupTable(
            hashed_df.groupBy("blob")
            .agg(F.min("place").alias("place"))
            .join(
                self.store.read("scans").drop("matches").hint("merge"), "blob", "left"
            )
            .withColumn(
                "rule_versions",
                F.array_except(F.lit(list(self.rules)), scanned_versions),
            )
            .filter(F.size("rule_versions") > 0),
            ["blob", "place"],
        )
        n_pairs = (
            collect_aggregates(pending.table, n=F.sum(F.size("rule_versions"))).n or 0
        )
        if n_pairs:
            # Deduplicate so that each task shuffles only one copy of a repeated key.
            candidates = BloomFilter(pending.table, ["place"]).passing(hashed_df)
            deduplicated = top_k(candidates, pending.keys, [F.octet_length("text")], 1)
            scans = _merge_scans_by_blob(self._match(pending.onto_even(deduplicated)))
            self.store.apply(uuid.uuid4().hex, lambda: {"scans": scans})
        return n_pairs

    def scan(self, files: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Update the ledger and return each row's keys with its `blob` and `findings`.

        `findings` is a possibly empty array of (kind, start, end), sorted by start and then by
        rule order.
        """
        self.update(files, keys)
        locations = materialize(nest_columns(files, keys, blob=_content_hash()))
        return unnest_columns(
            lookup_join(locations, self._leaking_blobs(), ["blob"], "left"),
            blob=F.lower(F.hex("blob")),
            findings=F.coalesce("findings", F.array().cast(FINDINGS_TYPE)),
        )

    def redact(
        self, files: DataFrame, keys: Sequence[str], placeholder: str = "[SECRET]"
    ) -> DataFrame:
        """Update the ledger and return all rows with findings in `text` replaced by `placeholder`.

        Overlapping findings share one placeholder. Null texts and texts without findings are
        unchanged, and a Bloom filter lets them skip the shuffle for the join with the findings.
        """
        self.update(files, keys)
        spans_df = with_arrow_columns(
            self._leaking_blobs(), _get_clean_spans, SPANS_SCHEMA, F.col("findings")
        )
        span_lookup = LookupTable(spans_df.drop("findings"), ["blob"])
        candidates, clean_df = BloomFilter(span_lookup.table, ["blob"]).split(
            nest_columns(files, blob=_content_hash())
        )
        text = carried("text")
        clean_spans = F.col("stretches")
        masked_text = F.array_join(_extract_span_texts(text, clean_spans), placeholder)
        output_text = F.when(clean_spans.isNotNull(), masked_text).otherwise(text)
        updated_row = F.col(PASSTHROUGH_COLUMN).withField("text", output_text)
        redacted_df = span_lookup.onto(candidates, "left").withColumn(
            PASSTHROUGH_COLUMN, updated_row
        )
        return unnest_columns(clean_df).union(unnest_columns(redacted_df))

    def _leaking_blobs(self) -> DataFrame:
        """Return (blob, findings), excluding matches from outdated rule versions."""
        versions = F.lit(list(self.rules))
        kinds = F.lit([r.kind for r in self.rules.values()])

        def with_rule_index(match: Column) -> Column:
            index = F.array_position(versions, match.rule_version).cast("int")
            return F.struct(
                match.start.alias("start"), index.alias("rule"), match.end.alias("end")
            )

        current = F.sort_array(
            F.filter(F.transform("matches", with_rule_index), lambda m: m.rule > 0)
        )
        findings = F.transform(
            current, lambda m: F.struct(kinds[m.rule - 1], m.start, m.end)
        )
        matched_df = self.store.read("scans").filter(F.size("matches") > 0)
        return matched_df.select("blob", findings.cast(FINDINGS_TYPE).alias("findings"))

    def _match(self, blobs: DataFrame) -> DataFrame:
        rules = self.rules

        def match_batch(texts: pa.Array, rule_versions: pa.Array) -> tuple:
            matches = [
                [
                    (version, *span)
                    for version in versions
                    for span in rules[version].spans(text)
                ]
                for text, versions in zip(texts.to_pylist(), rule_versions.to_pylist())
            ]
            return (matches,)

        return with_arrow_columns(
            blobs, match_batch, MATCHES_SCHEMA, F.col("text"), F.col("rule_versions")
        )


def _get_clean_spans(findings: pa.Array) -> tuple:
    """Return the spans before, between and after each blob's findings, including empty spans."""

    def find_gaps(spans: Sequence[dict]) -> Iterator[tuple[int, int]]:
        cursor = 0
        for span in spans:
            if span["start"] >= cursor:
                yield cursor, span["start"]
            cursor = max(cursor, span["end"])
        yield cursor, END_OF_TEXT

    return ([list(find_gaps(spans.as_py())) for spans in findings],)


def _extract_span_texts(text: Column, spans: Column) -> Column:
    """Return the substring of `text` for each span.

    Seeking to a character offset takes linear time. Splitting the text into blocks first avoids
    rescanning from the start for every finding, which matters for texts such as checksum lists.
    """

    def extract_span(blocks: Column, span: Column) -> Column:
        first, last = (
            (offset / BLOCK_CHARS).cast("int") for offset in (span.start, span.end)
        )
        block_text = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
        return F.substring(
            block_text, span.start % BLOCK_CHARS + 1, span.end - span.start
        )

    text_blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}+"), 0)
    return let(
        text_blocks,
        lambda blocks: F.transform(spans, lambda s: extract_span(blocks, s)),
    )


def _content_hash() -> Column:
    # Make the join key non-nullable, or Spark would hash every text again for its null check.
    return F.coalesce(F.unhex(F.sha2(null_to_empty("text"), 256)), F.lit(b""))


def _merge_scans_by_blob(scans: DataFrame) -> DataFrame:
    """Merge scans into one row per blob.

    Two scans of a blob are either identical or share no rule version, so no match is duplicated.
    """
    aggs = (
        F.flatten(F.collect_set(name)).alias(name)
        for name in ("rule_versions", "matches")
    )
    return scans.groupBy("blob").agg(*aggs)
