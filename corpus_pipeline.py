"""Pipeline that filters, deduplicates, mixes and encodes raw documents into a training set.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus directory, and processes the
full output of the previous stage. All stages but the last preserve the input columns, whatever
their names; the last replaces `text` with its output columns. Every stage handles texts of any
length without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import queries
from wordloom.llm.secret_ledger import BlobLedger
from wordloom.llm.simhash import drop_near_duplicates
from wordloom.llm.tables import read_text_table
from wordloom.sources.filesystem import as_table, create_scratch_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on the corpus labels classifies as low quality or toxic.

    Null and blank texts are also dropped. If no document is labelled, all other rows are kept.
    """
    return _unnest_document(
        queries.grade_documents(_nest_document(docs, "doc_id", "text"), sf_dir).filter(
            "keep"
        )
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the document with the smallest id in each cluster.

    Documents are linked when the SimHashes of their 4-word shingles are within Hamming distance 4.
    Duplicate rows are kept once, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder and recompute `n_chars`.

    No rows are dropped. Texts without secrets, including null texts, are unchanged.
    """
    redacted_df = BlobLedger(spark, create_scratch_folder(spark, "ledger")).redact(
        docs, ["doc_id"]
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to meet token targets by source, language and topic.

    Every source and language, including rare values and null, has its own target. Topics are
    learned from the stage's input. Null texts count as zero tokens, and duplicate rows get the
    same sampling decision.
    """
    return _unnest_document(
        queries.mix_documents(_nest_document(docs, "doc_id", "text", "lang", "source"))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids and verify that they decode to the original.

    A null text gets null ids.
    """
    return queries.encode_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to the shared directory."""
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = as_table(stage(spark, docs, sf_dir), name)
    return docs


def _nest_document(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Nest each row in a struct and expose only the columns that an operator requires.

    This prevents the operator's output columns from overwriting input columns.
    """
    return docs.select(F.struct("*").alias("document"), *required_columns)


def _unnest_document(df: DataFrame) -> DataFrame:
    return df.select("document.*")
