"""Directory and small-file utilities for any Hadoop file system available to the session."""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager, suppress
from typing import NamedTuple

import pyarrow as pa
from py4j.java_gateway import JavaClass, JavaObject, get_java_class
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.errors import InvalidStoreError
from wordloom.plans.lineage import materialize, get_checkpoint_dir

SUCCESS_MARKER = "_SUCCESS"
CODECS_KEY = "io.compression.codecs"
CODEC_FACTORY = "hadoop.io.compress.CompressionCodecFactory"
SPLITTABLE_CODEC = "hadoop.io.compress.SplittableCompressionCodec"
SCALA_SEQUENCE = "scala.collection.immutable.ArraySeq"
# With these options Parquet delta-encodes increasing IDs once they outgrow dictionary encoding.
DELTA_ENCODING_OPTIONS = {"parquet.writer.version": "v2"}


class StoredSize(NamedTuple):
    """File count and total size in bytes under a path."""

    n_files: int
    n_bytes: int


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories matching a path or glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or [])


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and directories matching a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        match.getPath().getName() for match in fs.globStatus(hadoop_path) or []
    )


def get_stored_size(spark: SparkSession, pattern: str) -> StoredSize:
    """Return the count and total size of the files at or under a path or glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    summaries = [fs.getContentSummary(match.getPath()) for match in matches]
    return StoredSize(
        sum(s.getFileCount() for s in summaries), sum(s.getLength() for s in summaries)
    )


def get_visible_size(spark: SparkSession, path: str) -> StoredSize:
    """Return the count and size of the files Spark would read under a path, summed in the JVM."""
    return get_input_size(spark.read.load(path, "binaryFile", recursiveFileLookup=True))


def get_input_size(source_df: DataFrame) -> StoredSize:
    """Return the count and total size of the files in a source's file index."""
    file_index = source_df._jdf.queryExecution().analyzed().relation().location()
    return StoredSize(len(file_index.inputFiles()), file_index.sizeInBytes())


def count_row_groups(spark: SparkSession, path: str) -> int:
    """Read the number of row groups from a Parquet file's footer."""
    fs, hadoop_path = _resolve_path(spark, path)
    reader_class = java_class(spark, "parquet.hadoop.ParquetFileReader")
    with closing(reader_class.open(fs.getConf(), hadoop_path)) as reader:
        return len(reader.getRowGroups())


def list_glob_matches(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Return one (path) row per pattern and matching file or directory."""
    stat_to_paths = java_class(spark, "hadoop.fs.FileUtil").stat2Paths
    joined_paths = []
    for pattern in patterns:
        fs, hadoop_path = _resolve_path(spark, pattern)
        joined_paths.append(
            _to_scala_seq(spark, stat_to_paths(fs.globStatus(hadoop_path))).mkString(
                "\0"
            )
        )
    matches_df = spark.createDataFrame(pa.table({"paths": joined_paths}))
    return matches_df.select(F.explode(F.split("paths", "\0")).alias("path"))


def list_input_files(source_df: DataFrame) -> DataFrame:
    """Return one (path) row with the URI of each file in a source's file index."""
    spark = source_df.sparkSession
    string_encoder = java_class(spark, "spark.sql.Encoders").STRING()
    paths = spark._jsparkSession.createDataset(
        _to_scala_seq(spark, source_df._jdf.inputFiles()), string_encoder
    )
    return DataFrame(paths.toDF(), spark).toDF("path")


def get_codec_suffixes(spark: SparkSession, only_splittable: bool = False) -> list[str]:
    """Return the file suffixes that Hadoop can decompress with the session's configuration."""
    conf, suffixes = get_hadoop_conf(spark), set()
    factory_class = java_class(spark, CODEC_FACTORY)
    factory = factory_class(conf)
    splittable_interface = get_java_class(java_class(spark, SPLITTABLE_CODEC))
    for codec_class in factory_class.getCodecClasses(conf):
        if only_splittable and not splittable_interface.isAssignableFrom(codec_class):
            continue
        codec = factory.getCodecByClassName(codec_class.getName())
        # A codec whose native library is missing is listed, but has no decompressor.
        with suppress(Py4JJavaError):
            codec.getDecompressorType()
            suffixes.add(codec.getDefaultExtension())
    return sorted(suffixes)


def get_codec_class(spark: SparkSession, name: str) -> JavaObject:
    """Return the Hadoop codec class for a name such as "snappy" or "bzip2"."""
    factory = java_class(spark, CODEC_FACTORY)(get_hadoop_conf(spark))
    if (codec_class := factory.getCodecClassByName(name)) is None:
        raise ValueError(f"the session has no codec named {name!r}")
    return codec_class


def codec_buffer_bytes(spark: SparkSession, name: str) -> int:
    """Return the maximum chunk size accepted by the session's "snappy" or "lz4" decompressor."""
    return get_hadoop_conf(spark).getInt(
        f"io.compression.codec.{name}.buffersize", 2**18
    )


def get_raw_read_options(spark: SparkSession, suffix: str) -> dict[str, str]:
    """Return reader options that bypass decompression for files with the given suffix."""
    codec = java_class(spark, "hadoop.io.compress.PassthroughCodec")
    configured_codecs = get_hadoop_conf(spark).getTrimmedStrings(CODECS_KEY)
    # The name of the second option differs between Hadoop builds.
    return {
        CODECS_KEY: ",".join([*configured_codecs, codec.CLASSNAME]),
        codec.OPT_EXTENSION: suffix,
    }


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not (fs.exists(hadoop_path) or fs.mkdirs(hadoop_path)):
        raise OSError(f"could not create {path}")


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not exist."""
    require_absent(spark, new_path)
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_path(spark, new_path)[1]):
        raise OSError(f"could not move {path} to {new_path}")


def write_small_file(spark: SparkSession, path: str, content: str = "") -> None:
    """Write a string to a new file, failing if the file already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content.encode())


def write_json(spark: SparkSession, path: str, metadata: dict) -> None:
    """Write table or model metadata to a small JSON file."""
    write_small_file(spark, path, json.dumps(metadata, indent=2))


def read_json(spark: SparkSession, path: str) -> dict:
    """Read metadata written by `write_json`."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        raise InvalidStoreError(
            f"{path} is missing, so its folder holds something else"
        )
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def require_input(spark: SparkSession, path: str) -> None:
    """Raise FileNotFoundError if a path or glob pattern matches nothing."""
    if not count_glob_matches(spark, path):
        raise FileNotFoundError(f"input {path} does not exist")


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise FileExistsError if the output path exists. This library never overwrites output."""
    if exists(spark, path):
        raise FileExistsError(f"output {path} already exists")


def require_complete(spark: SparkSession, path: str) -> None:
    """Raise if a stored result is missing or has no success marker."""
    require_input(spark, path)
    if not exists(spark, f"{path}/{SUCCESS_MARKER}"):
        raise InvalidStoreError(
            f"{path} is incomplete: it has no {SUCCESS_MARKER} marker"
        )


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory; on success, add a success marker and rename it to `path`.

    Readers never see partial output, and a failed run leaves `path` free for a retry.
    """
    require_absent(spark, path)
    fs, target = _resolve_path(spark, path)
    parent = fs.makeQualified(target).getParent().toString().rstrip("/")
    staging_path = f"{parent}/_draft-{uuid.uuid4().hex}"
    _, staging_hadoop_path = _resolve_path(spark, staging_path)
    try:
        yield staging_path
        if not exists(spark, f"{staging_path}/{SUCCESS_MARKER}"):
            write_small_file(spark, f"{staging_path}/{SUCCESS_MARKER}")
        rename(spark, staging_path, path)
    except Exception:
        fs.delete(staging_hadoop_path, True)
        raise


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a directory under the shared checkpoint directory, deleted on application exit."""
    path = f"{get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return qualified(spark, path)


def resolve_output_path(
    spark: SparkSession, label: str, store: str | None = None
) -> str:
    """Return the path for `label` under the persistent `store`, or else a new scratch directory."""
    return f"{store or create_scratch_folder(spark, label)}/{label}"


def as_table(
    rows: DataFrame,
    label: str,
    partition_by: Sequence[str] = (),
    store: str | None = None,
    **options: str,
) -> DataFrame:
    """Write the rows as Parquet to the path from `resolve_output_path` and read them back.

    Unlike a checkpoint, this also resets the optimizer's size estimate. Iterative self-joins
    need that, since every join squares the estimate.
    """
    spark = rows.sparkSession
    path = resolve_output_path(spark, label, store)
    rows.write.options(**options).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def ensure_deterministic(rows: DataFrame, label: str) -> DataFrame:
    """Return a DataFrame that yields the same rows on every evaluation.

    A deterministic file scan is returned unchanged; anything else is materialized with `as_table`.
    """
    plan = node = rows._jdf.queryExecution().sparkPlan()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    is_file_scan = node.getClass().getSimpleName() == "FileSourceScanExec"
    return rows if is_file_scan and plan.deterministic() else as_table(rows, label)


class RollingCheckpoint:
    """Keeps only the latest checkpoint, for loops where each iteration needs just the last one."""

    def __init__(self):
        self._own_folder = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows, then delete the checkpoint from the previous call."""
        checkpointed_df = materialize(rows)
        if self._own_folder:
            fs, hadoop_path = _resolve_path(rows.sparkSession, self._own_folder)
            fs.delete(hadoop_path, True)
        self._own_folder = (
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        return checkpointed_df


def qualified(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and authority so every process resolves it the same way."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_hadoop_conf(spark: SparkSession) -> JavaObject:
    """Return a copy of the Hadoop configuration used by Spark's readers, including `spark.conf`."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def java_class(spark: SparkSession, name: str) -> JavaClass:
    """Look up a Spark, Hadoop or Parquet JVM class by its name relative to `org.apache`."""
    return getattr(spark._jvm, f"org.apache.{name}")


def _to_scala_seq(spark: SparkSession, array: JavaObject) -> JavaObject:
    return getattr(spark._jvm, SCALA_SEQUENCE).unsafeWrapArray(array)


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for a path string."""
    if not isinstance(path, str) or not path.strip():
        raise ValueError(f"a path must be a non-empty string, not {path!r}")
    hadoop_path = java_class(spark, "hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(get_hadoop_conf(spark)), hadoop_path
