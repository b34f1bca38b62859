"""Article indexes that apply upserts and deletes incrementally, without a rebuild."""

from collections.abc import Callable, Mapping
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.errors import require_positive
from wordloom.operators.postings import compute_term_frequencies
from wordloom.plans.joins import LookupTable, lookup_join
from wordloom.plans.lineage import materialize, collect_aggregates
from wordloom.sources.load_store import LoadStore, Table

VERSION_TYPE = "struct<edited_at: timestamp, edit_id: bigint>"


class EditableIndex:
    """A merge-on-read index whose entries are tagged with their source article's version.

    Each batch of edits is append-only: it adds the entries for the new texts and the new version
    of each edited article. Reads filter to current versions. A delete is a tombstone (a version
    with no entries), so late-arriving older edits cannot undo it. Compaction drops entries that
    are superseded within the batches being merged. The snapshot is stored separately and is
    never rewritten, however many batches follow.

    `entries_of` maps (article_id, text) rows to index entries with the given `schema`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        entries_of: Callable[[DataFrame], DataFrame],
        schema: str,
        sort_by: str,
    ):
        self._entries_of = entries_of
        sort_cols = [sort_by, "article_id"]
        self._snapshot = LoadStore(
            spark, f"{path}/snapshot", {"entries": Table(schema, sort_by=sort_cols)}
        )
        self.edits = LoadStore(
            spark,
            f"{path}/edits",
            {
                "entries": Table(
                    f"{schema}, version {VERSION_TYPE}", sort_by=sort_cols
                ),
                "versions": Table(
                    f"article_id bigint, current {VERSION_TYPE}", merge=_latest_versions
                ),
            },
            purge=_drop_superseded_entries,
        )

    def index_snapshot(self, articles: DataFrame) -> bool:
        """Index the initial snapshot of the articles, unless it has already been indexed."""
        return self._snapshot.apply(
            "articles", lambda: {"entries": self._entries_of(articles)}
        )

    def apply_edits(self, batch_id: str, edits: DataFrame) -> bool:
        """Apply one batch. Per article, the latest `edited_at` wins, then the highest `edit_id`."""
        return self.edits.apply(batch_id, lambda: self.changes(edits))

    def apply_in_loads(self, edits: DataFrame, n_batches: int) -> None:
        """Apply a backlog of edits in `n_batches` batches covering equal `loaded_at` intervals."""
        require_positive("n_loads", n_batches)
        loaded_at_micros = F.unix_micros("loaded_at")
        first, last = collect_aggregates(
            edits, first=F.min(loaded_at_micros), last=F.max(loaded_at_micros)
        )
        if first is None:
            return
        bounds = {
            first + (last + 1 - first) * i // n_batches for i in range(n_batches + 1)
        }
        for start, end in pairwise(sorted(bounds)):
            interval = [
                F.timestamp_micros(F.lit(micros)) for micros in (start, end - 1)
            ]
            self.apply_edits(
                f"{start}-{end}", edits.filter(F.col("loaded_at").between(*interval))
            )

    def changes(self, edits: DataFrame) -> dict[str, DataFrame]:
        """Return the rows that a batch of edits appends to each table in the store."""
        version = F.struct("edited_at", "edit_id").alias("version")
        new_text = F.when(~F.col("is_removal"), F.col("text")).alias("text")
        edited_ids = edits.select("article_id").distinct()
        current_versions = lookup_join(
            self.edits.read("versions"), edited_ids, ["article_id"], "semi"
        )
        latest_edits = materialize(
            edits.groupBy("article_id")
            .agg(F.max(F.struct(version, new_text)).alias("edit"))
            .select("article_id", "edit.*")
            .join(current_versions, "article_id", "left")
            .filter(F.col("current").isNull() | (F.col("version") > F.col("current")))
        )
        versions = latest_edits.select("article_id", "version")
        return {
            "entries": self._entries_of(latest_edits).join(versions, "article_id"),
            "versions": versions.withColumnRenamed("version", "current"),
        }

    def snapshot_entries(self) -> DataFrame:
        """Return the entries of the initial snapshot, with no edits applied."""
        return self._snapshot.read("entries")

    def entries(self) -> DataFrame:
        """Return the entries for the current articles, equivalent to a full rebuild."""
        snapshot = self.snapshot_entries()
        edit_entries, versions = self.edits.read_together("entries", "versions")
        all_entries = snapshot.unionByName(edit_entries, allowMissingColumns=True)
        joined = lookup_join(all_entries, versions, ["article_id"], "left")
        return joined.filter(F.col("version").eqNullSafe(F.col("current"))).select(
            snapshot.columns
        )


def editable_term_index(spark: SparkSession, path: str) -> EditableIndex:
    """Return an inverted index of (term, article_id, tf) that supports incremental edits."""
    return EditableIndex(
        spark,
        path,
        entries_of=lambda articles: compute_term_frequencies(articles, ["article_id"]),
        schema="term string, article_id bigint, tf bigint",
        sort_by="term",
    )


def _latest_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy("article_id").agg(F.max("current").alias("current"))


def _drop_superseded_entries(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    current_versions = LookupTable(
        tables["versions"].toDF("article_id", "version"), ["article_id", "version"]
    )
    return {**tables, "entries": current_versions.onto_even(tables["entries"], "semi")}
