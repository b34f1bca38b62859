"""Manifests of an output's file count and total size, used to detect missing or truncated files.

A success marker only shows that the writer finished. After an interrupted copy, Spark and Hadoop
would silently read the remaining files as a smaller dataset.
"""

from pyspark.sql import SparkSession

from wordloom.errors import InvalidStoreError
from wordloom.sources import filesystem

MANIFEST_FILE = "_manifest.json"


def write_manifest(spark: SparkSession, path: str, **layout: int) -> None:
    """Record the count and size of a finished output's visible files, plus `layout` metadata."""
    size = filesystem.get_visible_size(spark, path)
    filesystem.write_json(
        spark, f"{path}/{MANIFEST_FILE}", {**size._asdict(), **layout}
    )


def validate_manifest(spark: SparkSession, path: str) -> dict[str, int]:
    """Return a directory's manifest, raising if the directory is incomplete or does not match it.

    Files are listed but not read. The manifest is optional, as other programs do not write one.
    """
    filesystem.require_complete(spark, path)
    if not filesystem.exists(spark, f"{path}/{MANIFEST_FILE}"):
        return {}
    manifest = filesystem.read_json(spark, f"{path}/{MANIFEST_FILE}")
    n_files, n_bytes = filesystem.get_visible_size(spark, path)
    if (n_files, n_bytes) != (manifest["n_files"], manifest["n_bytes"]):
        raise InvalidStoreError(
            f"{path} is incomplete or altered: it was written with {manifest['n_files']} files of"
            f" {manifest['n_bytes']} bytes, and has {n_files} of {n_bytes}"
        )
    return manifest
