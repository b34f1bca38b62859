"""Model persistence. Parameters grow with the vocabulary, so they are stored as tables."""

from dataclasses import dataclass, fields
from typing import Self

from pyspark.sql import SparkSession

from wordloom.sources.filesystem import publishing, require_complete


@dataclass(frozen=True)
class TableModel:
    """A model whose fields are all DataFrames, each saved in a subdirectory named after it."""

    def save(self, path: str) -> Self:
        """Save the model to `path` as Parquet and return the reloaded model."""
        tables = {field.name: getattr(self, field.name) for field in fields(self)}
        spark = next(iter(tables.values())).sparkSession
        with publishing(spark, path) as staging_path:
            for name, table in tables.items():
                table.write.parquet(f"{staging_path}/{name}")
        return self.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model from `path`."""
        require_complete(spark, path)
        return cls(
            *[spark.read.parquet(f"{path}/{field.name}") for field in fields(cls)]
        )
