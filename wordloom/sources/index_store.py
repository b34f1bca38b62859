"""On-disk inverted index: a postings table and a term dictionary with one row per term."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordloom.errors import InvalidStoreError
from wordloom.plans.joins import LookupTable, lookup_join
from wordloom.sources.filesystem import (
    DELTA_ENCODING_OPTIONS,
    publishing,
    require_complete,
)
from wordloom.sources.manifests import validate_manifest, write_manifest
from wordloom.sources.sorted_parts import PARTITION_COLUMN, SortedParts

LINE_POSTINGS_SCHEMA = "term string, file_id bigint, byte_offset bigint, tf bigint"
DOCUMENT_POSTINGS_SCHEMA = "term string, doc bigint, tf bigint"
TERMS_SCHEMA = "term string, df bigint, total_tf bigint, max_tf bigint"


class StoredIndex:
    """Postings (term, document columns, tf) in sorted partitions, with per-term statistics.

    A posting list is stored as consecutive rows rather than a single value, so lists of any
    length can be written and read.
    """

    def __init__(self, spark: SparkSession, path: str, expected: str | None = None):
        """Open an index. Raise if it is missing, incomplete or not in the `expected` schema."""
        validate_manifest(spark, path)
        try:
            require_complete(spark, f"{path}/terms")
            self._postings = SortedParts(spark, f"{path}/postings")
        except FileNotFoundError as error:
            raise InvalidStoreError(f"{path} is not an index: {error}") from error
        actual_schema = self._postings.schema.simpleString()
        if expected and actual_schema != StructType.fromDDL(expected).simpleString():
            raise InvalidStoreError(
                f"{path} holds postings of {actual_schema}, not of {expected}"
            )
        self._spark = spark
        self._path = path

    @classmethod
    def write(
        cls,
        postings: DataFrame,
        path: str,
        parts: int,
        document_cols: Sequence[str],
        **side_tables: DataFrame,
    ) -> "StoredIndex":
        """Write postings sorted by term and `document_cols`, along with any side tables.

        A term's document frequency (df) is its posting count, or the sum of `n_lines` if present.
        """
        spark = postings.sparkSession
        doc_freq = F.sum("n_lines") if "n_lines" in postings.columns else F.count("*")
        term_stats = [
            doc_freq.alias("df"),
            F.sum("tf").alias("total_tf"),
            F.max("tf").alias("max_tf"),
        ]
        with publishing(spark, path) as staging_path:
            stored_postings = SortedParts.write(
                postings,
                f"{staging_path}/postings",
                parts,
                "term",
                document_cols,
                **DELTA_ENCODING_OPTIONS,
            )
            terms_df = stored_postings.rows().groupBy("term").agg(*term_stats)
            terms_df.sortWithinPartitions("term").write.parquet(f"{staging_path}/terms")
            for name, table in side_tables.items():
                table.write.parquet(f"{staging_path}/{name}")
            write_manifest(spark, staging_path)
        return cls(spark, path)

    def postings(self) -> DataFrame:
        """Return all postings."""
        return self._postings.rows()

    def terms(self) -> DataFrame:
        """Return the term dictionary as (term, df, total_tf, max_tf)."""
        return self._spark.read.schema(TERMS_SCHEMA).parquet(f"{self._path}/terms")

    def side_table(self, name: str) -> DataFrame:
        """Read a table stored with the index, such as its list of source files."""
        return self._spark.read.parquet(f"{self._path}/{name}")

    def entries(self, numbered: bool = False) -> DataFrame:
        """Return all postings with their term's df and, if `numbered`, list position `pos`."""
        doc_freqs = self.terms().select("term", "df")
        if not numbered:
            return LookupTable(doc_freqs, ["term"], load="df").onto_stored(
                self.postings()
            )
        entries_df = self._postings.numbered("term", "pos", beside=doc_freqs)
        return entries_df.select(
            "term", *entries_df.drop(PARTITION_COLUMN, "term").columns
        )

    def lookup(self, terms: Sequence[str]) -> DataFrame:
        """Return postings and df for a few terms by exact match. Unknown terms yield no rows."""
        matched_terms = (
            self.terms().filter(F.col("term").isin(*terms)).select("term", "df")
        )
        return lookup_join(
            self._postings.rows_for(terms), matched_terms, ["term"], load="df"
        )

    def lookup_all(self, requests_df: DataFrame) -> DataFrame:
        """Like `lookup`, but takes a DataFrame of any size with a `term` column."""
        requested_terms = requests_df.select("term").distinct()
        term_lookup = LookupTable(
            self.terms().select("term", "df").join(requested_terms, "term", "semi"),
            ["term"],
        )
        return term_lookup.onto(self._postings.pruned_to(term_lookup))
