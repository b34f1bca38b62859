"""Read and write word pairs with a count or relative frequency, as `w1 TAB w2 TAB value` lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.sources.filesystem import publishing
from wordloom.sources.manifests import validate_manifest, write_manifest
from wordloom.sources.sorted_parts import write_text_parts


def write_pair_files(
    pairs: DataFrame,
    value_col: str,
    path: str,
    parts: int,
    keep_stripes_together: bool = True,
) -> None:
    """Write the pairs to `parts` partitions, each sorted by w1 and then w2.

    Pairs are partitioned by w1 if `keep_stripes_together` is set, and otherwise by (w1, w2), which
    balances the partitions. Each partition is a directory of files that are sorted when read in
    order, so neither a large partition nor a very frequent word causes a straggler task.
    """
    partition_keys, sort_keys = (
        (["w1"], ["w2"]) if keep_stripes_together else (["w1", "w2"], [])
    )
    record = F.concat_ws("\t", "w1", "w2", F.col(value_col).cast("string"))
    with publishing(pairs.sparkSession, path) as staging_dir:
        write_text_parts(pairs, record, staging_dir, parts, partition_keys, sort_keys)
        write_manifest(pairs.sparkSession, staging_dir)


def read_pair_files(
    spark: SparkSession, path: str, value_col: str, value_type: str
) -> DataFrame:
    """Read pair files as (w1, w2, `value_col`), raising if any are missing or truncated."""
    validate_manifest(spark, path)
    lines = spark.read.text(path, recursiveFileLookup=True)
    fields = lines.select(F.split("value", "\t").alias("fields"))
    w1, w2, raw_value = (F.col("fields")[i] for i in range(3))
    return fields.select(
        w1.alias("w1"), w2.alias("w2"), raw_value.cast(value_type).alias(value_col)
    )
