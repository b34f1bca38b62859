"""Convert between DataFrames and Hadoop key-value records without leaving the JVM.

The equivalent PySpark APIs pickle every record and only see the configuration that the application
started with. This module calls Spark's Scala internals instead, which is why the package pins its
Spark version.
"""

import re

from py4j.java_gateway import JavaObject, get_java_class
from pyspark.sql import DataFrame, SparkSession

from wordloom.sources.filesystem import (
    StoredSize,
    get_codec_class,
    get_hadoop_conf,
    java_class,
    get_raw_read_options,
)

TEXT = "hadoop.io.Text"
NUMBER = "hadoop.io.LongWritable"
TEXT_INPUT_FORMAT = "hadoop.mapred.TextInputFormat"
SEQUENCE_INPUT_FORMAT = "hadoop.mapreduce.lib.input.SequenceFileInputFormat"
SEQUENCE_OUTPUT_FORMAT = "hadoop.mapred.SequenceFileOutputFormat"
INPUT = "mapreduce.input.fileinputformat"
OUTPUT = "mapreduce.output.fileoutputformat"
CLONE_CONF_KEY = "spark.hadoop.cloneConf"
# Hadoop's only splittable compression format, unless the cluster adds other codecs.
BZIP2_SUFFIX = ".bz2"
# Fail the job on a corrupt or missing file, regardless of the application config.
IGNORE_CORRUPT = IGNORE_MISSING = False


def read_offset_lines(
    spark: SparkSession,
    pattern: str,
    split_bytes: int,
    expected_size: StoredSize,
    raw_suffix: str | None = None,
) -> DataFrame:
    """Read the text files at or under a path or glob pattern as (byte_offset, line).

    Raises FileNotFoundError if there are fewer files than in `expected_size`. Files ending in
    `raw_suffix` are read without decompression.
    """
    n_files, n_bytes = expected_size
    conf = _build_input_conf(spark, pattern)
    conf.set(f"{INPUT}.input.dir.recursive", "true")
    conf.set(f"{INPUT}.split.minsize", str(split_bytes))
    if raw_suffix:
        _update_conf(conf, get_raw_read_options(spark, raw_suffix))
    rdd = _create_line_rdd(spark, conf, n_splits=n_bytes // split_bytes + 1)
    job_conf = rdd.getJobConf()
    # Offsets into decompressed data are only known when a file is read from the start, so compute
    # the input splits with a non-splittable codec, then restore the real codec for reading.
    original_values = _update_conf(job_conf, get_raw_read_options(spark, BZIP2_SUFFIX))
    rdd.getNumPartitions()
    _update_conf(job_conf, original_values)
    if (n_found := job_conf.getLong(f"{INPUT}.numinputfiles", 0)) < n_files:
        raise FileNotFoundError(
            f"only {n_found} of the {n_files} files at {pattern} are left"
        )
    return _to_dataframe(spark, rdd, NUMBER).toDF("byte_offset", "line")


def read_sequence_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read SequenceFiles with Text keys and values from a directory or glob as (key, value)."""
    rdd = _create_sequence_file_rdd(spark, _build_input_conf(spark, pattern))
    return _to_dataframe(spark, rdd, TEXT).toDF("key", "value")


def save_as_sequence_files(
    pairs_df: DataFrame, path: str, compression: str | None = None
) -> None:
    """Write two non-null string columns as Text keys and values, one SequenceFile per partition.

    `compression` names a codec available to the session, such as "snappy", for block compression.
    """
    spark = pairs_df.sparkSession
    conf = _build_job_conf(spark)
    conf.setBoolean(f"{OUTPUT}.compress", bool(compression))
    if compression:
        conf.set(
            f"{OUTPUT}.compress.codec", get_codec_class(spark, compression).getName()
        )
        conf.set(f"{OUTPUT}.compress.type", "BLOCK")
    string_rdd = getattr(pairs_df._jdf, "as")(_build_encoder(spark, TEXT)).rdd()
    to_writable = java_class(spark, "spark.api.python.JavaToWritableConverter")()
    writable_rdd = _convert_rdd(spark, string_rdd, to_writable).toJavaRDD()
    pair_rdd = java_class(spark, "spark.api.java.JavaPairRDD").fromJavaRDD(writable_rdd)
    pair_rdd.saveAsHadoopFile(
        path, *_classes(spark, TEXT, TEXT, SEQUENCE_OUTPUT_FORMAT), conf
    )


def _build_job_conf(spark: SparkSession) -> JavaObject:
    return java_class(spark, "hadoop.mapred.JobConf")(get_hadoop_conf(spark))


def _build_input_conf(spark: SparkSession, pattern: str) -> JavaObject:
    conf = _build_job_conf(spark)
    conf.set(f"{INPUT}.inputdir", re.sub(r"[\\,]", r"\\\g<0>", pattern))
    return conf


def _update_conf(
    conf: JavaObject, updates: dict[str, str | None]
) -> dict[str, str | None]:
    """Set each key, or unset it if its value is None, and return the previous values."""
    previous_values = {key: conf.get(key) for key in updates}
    for key, value in updates.items():
        if value is None:
            conf.unset(key)
        else:
            conf.set(key, value)
    return previous_values


def _create_line_rdd(
    spark: SparkSession, conf: JavaObject, n_splits: int
) -> JavaObject:
    """Create a HadoopRDD with the old `mapred` API, where an executor's readers share one config.

    The new `mapreduce` API copies the config per file, and a task retains all copies until it ends.
    """
    serializable_conf = java_class(spark, "spark.util.SerializableConfiguration")(conf)
    spark_conf = spark._jsc.sc().conf()
    # This config is used by a single scan, so there is no need to clone it.
    original_clone_conf = spark_conf.get(CLONE_CONF_KEY, "false")
    spark_conf.set(CLONE_CONF_KEY, "false")
    try:
        return java_class(spark, "spark.rdd.HadoopRDD")(
            spark._jsc.sc(),
            spark._jsc.broadcast(serializable_conf),
            getattr(spark._jvm, "scala.Option").empty(),
            *_classes(spark, TEXT_INPUT_FORMAT, NUMBER, TEXT),
            n_splits,
            IGNORE_CORRUPT,
            IGNORE_MISSING,
        )
    finally:
        spark_conf.set(CLONE_CONF_KEY, original_clone_conf)


def _create_sequence_file_rdd(spark: SparkSession, conf: JavaObject) -> JavaObject:
    return java_class(spark, "spark.rdd.NewHadoopRDD")(
        spark._jsc.sc(),
        *_classes(spark, SEQUENCE_INPUT_FORMAT, TEXT, TEXT),
        conf,
        IGNORE_CORRUPT,
        IGNORE_MISSING,
    )


def _to_dataframe(spark: SparkSession, rdd: JavaObject, key_class: str) -> DataFrame:
    # The converter only needs a config to clone Writables other than text and numbers.
    to_java = java_class(spark, "spark.api.python.WritableToJavaConverter")(None)
    converted_rdd = _convert_rdd(spark, rdd, to_java)
    return DataFrame(
        spark._jsparkSession.createDataset(
            converted_rdd, _build_encoder(spark, key_class)
        ).toDF(),
        spark,
    )


def _convert_rdd(
    spark: SparkSession, rdd: JavaObject, converter: JavaObject
) -> JavaObject:
    hadoop_util = java_class(spark, "spark.api.python.PythonHadoopUtil")
    return hadoop_util.convertRDD(rdd, converter, converter)


def _build_encoder(spark: SparkSession, key_class: str) -> JavaObject:
    encoders = java_class(spark, "spark.sql.Encoders")
    key_encoder = encoders.LONG() if key_class == NUMBER else encoders.STRING()
    return encoders.tuple(key_encoder, encoders.STRING())


def _classes(spark: SparkSession, *names: str) -> list[JavaObject]:
    return [get_java_class(java_class(spark, name)) for name in names]
