"""Jobs that read text and write bigram statistics as sorted `w1 TAB w2 TAB value` files."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wordloom.jobs.arguments import validate_job_args
from wordloom.operators import bigrams
from wordloom.sources.pair_files import write_pair_files
from wordloom.sources.text_files import read_lines


def count_pairs(
    spark: SparkSession, parts: int, input_path: str, output_path: str
) -> None:
    """Count adjacent word pairs, and distribute them evenly across the output partitions."""
    job = _PairStatisticsJob(bigrams.pair_counts, "n", keep_stripes_together=False)
    job.run(spark, parts, input_path, output_path)


def count_stripes(
    spark: SparkSession, parts: int, input_path: str, output_path: str
) -> None:
    """Count adjacent word pairs, keeping all successors of a word in the same partition."""
    _PairStatisticsJob(bigrams.pair_counts, "n").run(
        spark, parts, input_path, output_path
    )


def share_by_occurrences(
    spark: SparkSession, parts: int, input_path: str, output_path: str
) -> None:
    """Write each pair's frequency relative to its first word's count, including at line ends."""
    _PairStatisticsJob(bigrams.relfreq_by_occurrences, "rel_freq").run(
        spark, parts, input_path, output_path
    )


def share_by_successors(
    spark: SparkSession, parts: int, input_path: str, output_path: str
) -> None:
    """Write each pair's relative frequency among the pairs with the same first word."""
    _PairStatisticsJob(bigrams.relfreq_by_successors, "rel_freq").run(
        spark, parts, input_path, output_path
    )


@dataclass(frozen=True)
class _PairStatisticsJob:
    statistic: Callable[[DataFrame], DataFrame]
    value: str
    keep_stripes_together: bool = True

    def run(
        self, spark: SparkSession, parts: int, input_path: str, output_path: str
    ) -> None:
        validate_job_args(spark, parts, input_path, output_path)
        pairs = self.statistic(read_lines(spark, input_path))
        write_pair_files(
            pairs, self.value, output_path, parts, self.keep_stripes_together
        )
