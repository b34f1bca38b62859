"""Jobs that load article dumps and rank keywords by how many articles mention them."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.errors import MalformedInputError
from wordloom.operators.dumps import OK, STANDARD_ENVELOPE, Envelope, parse_dump_lines
from wordloom.operators.keywords import (
    KeywordLists,
    count_articles_by_keyword,
    filter_mentions,
)
from wordloom.plans.lineage import materialize
from wordloom.sources.filesystem import as_table, publishing, require_absent
from wordloom.sources.keyword_index import KeywordIndex
from wordloom.sources.text_files import read_lines

log = logging.getLogger(__name__)

# Programming languages ranked by default when no keywords are given.
LANGUAGES = (
    "JavaScript",
    "Java",
    "PHP",
    "Python",
    "C#",
    "C++",
    "Ruby",
    "CSS",
    "Objective-C",
    "Perl",
    "Scala",
    "Haskell",
    "MATLAB",
    "Clojure",
    "Groovy",
)


def read_shards(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files and directories as (shard, line) rows. Duplicate paths yield duplicate rows."""
    return read_lines(spark, paths).withColumnRenamed("path", "shard")


def load_articles(
    lines: DataFrame,
    path: str,
    envelope: Envelope = STANDARD_ENVELOPE,
    strict: bool = False,
) -> DataFrame:
    """Parse dump lines in one pass, write them partitioned by `status` and return the table.

    The `status=ok` partition holds the articles. The other partitions hold quarantined rows,
    which retain their raw `line`. If `strict`, any such row fails the job and nothing is published.
    """
    spark = lines.sparkSession
    is_rejected = F.col("status") != OK
    parsed = parse_dump_lines(lines, envelope)
    parsed = parsed.withColumn("line", F.when(is_rejected, F.col("line")))
    reader = spark.read.schema(parsed.schema)
    with publishing(spark, path) as staging_path:
        parsed.write.partitionBy("status").parquet(staging_path)
        if strict and (
            bad_row := reader.parquet(staging_path)
            .filter(is_rejected)
            .drop("line")
            .first()
        ):
            raise MalformedInputError(
                f"a dump line holds no article: {bad_row.asDict()}"
            )
    return reader.parquet(path)


def rank_keywords(
    spark: SparkSession,
    shard_paths: Sequence[str],
    output_path: str,
    keywords: Sequence[str] = LANGUAGES,
    strict: bool = False,
) -> DataFrame:
    """Rank keywords over dump shards, both directly and through an index, and return the report.

    The output contains `articles` (including quarantined rows), the keyword-to-article `index`
    and the `ranking`. `rank` covers every keyword, with ties going to the one listed later;
    `index_rank` covers only mentioned keywords, with ties broken alphabetically.
    """
    shards = read_shards(spark, shard_paths)
    require_absent(spark, output_path)
    keyword_lists = KeywordLists.of(spark, keywords)
    with publishing(spark, output_path) as staging_path:
        loaded = load_articles(shards, f"{staging_path}/articles", strict=strict)
        articles = loaded.filter(F.col("status") == OK).select(
            F.col("_metadata.file_name").alias("table_file"),
            F.col("_metadata.row_index").alias("table_row"),
            "title",
            "text",
        )
        key_cols = ["table_file", "table_row"]
        groups = as_table(keyword_lists.group_articles(articles, key_cols), "groups")
        direct_ranking = keyword_lists.rank_all(count_articles_by_keyword(groups))
        index = KeywordIndex.write_groups(groups, key_cols, f"{staging_path}/index")
        index_ranking = keyword_lists.rank_mentioned(index.group_sizes()).select(
            "keyword",
            F.col("n_articles").alias("n_indexed"),
            F.col("rank").alias("index_rank"),
        )
        joined = materialize(direct_ranking.join(index_ranking, "keyword", "left"))
        if not joined.filter(
            F.col("n_articles") != F.zeroifnull("n_indexed")
        ).isEmpty():
            raise RuntimeError("the keyword index disagrees with the direct count")
        report = joined.select("keyword", "n_articles", "rank", "index_rank")
        report.write.parquet(f"{staging_path}/ranking")
    return spark.read.schema(report.schema).parquet(f"{output_path}/ranking")


def extract_mentions(articles: DataFrame, keyword: str) -> tuple[DataFrame, int]:
    """Return the articles that mention a keyword and their count, scanning the table once."""
    matches = materialize(filter_mentions(articles, keyword))
    n_articles = matches.count()
    log.info("%d articles mention %r", n_articles, keyword)
    return matches, n_articles
