"""Jobs that apply an operator to a Parquet table and write the result to a new directory.

An output directory is published only once it is complete. It also contains the job's audit data
and fitted model, so a later batch can be processed the same way by passing the directory as
`like`. See each operator for how it handles invalid rows and edge cases.
"""

from pyspark.sql import DataFrame, SparkSession

from wordloom.llm.importance import (
    HashedNgrams,
    ImportanceModel,
    select_sampled_documents,
    resample,
)
from wordloom.llm.jaccard_join import JaccardJoin, deduplicate_by_component
from wordloom.llm.vector_codes import Codebooks
from wordloom.sources.filesystem import publishing, require_input
from wordloom.sources.manifests import validate_manifest, write_manifest

MODEL, CODEBOOKS = "model.json", "codebooks.json"


def draw_documents(
    spark: SparkSession,
    table: str,
    output: str,
    target: str | None = None,
    like: str | None = None,
    percent: int = 10,
    min_words: int = 20,
    longest_ngram: int = 1,
    seed: int = 2024,
) -> None:
    """Select documents that resemble a table of target texts, using importance resampling.

    The output contains the sampled `documents`, the `scores` of all documents, and the model.
    Without a `target`, the model is loaded from the previous output `like` and uses its own
    `longest_ngram`.
    """
    if bool(target) == bool(like):
        raise ValueError("give either `target` or `like`")
    documents = _read_with_required_columns(spark, table, "doc_id", "text")
    with publishing(spark, output) as staging_dir:
        if like:
            model = ImportanceModel.load(spark, _stored(spark, like, MODEL))
        else:
            features = HashedNgrams(longest_ngram)
            model = ImportanceModel.fit(
                documents, _read_with_required_columns(spark, target, "text"), features
            )
        scores = _store(
            resample(documents, model, percent, min_words, seed),
            f"{staging_dir}/scores",
        )
        select_sampled_documents(documents, scores).write.parquet(
            f"{staging_dir}/documents"
        )
        model.save(spark, f"{staging_dir}/{MODEL}")
        write_manifest(spark, staging_dir)


def drop_overlapping_documents(
    spark: SparkSession,
    table: str,
    output: str,
    shingle_words: int = 5,
    percent: int = 80,
) -> None:
    """Deduplicate documents by shingle-set similarity, keeping one per near-duplicate cluster.

    The output contains the retained `documents` and the `components`, which map every document
    to its cluster's representative.
    """
    documents = _read_with_required_columns(spark, table, "doc_id", "text")
    with publishing(spark, output) as staging_dir:
        join = JaccardJoin(documents, shingle_words, percent)
        components = _store(join.components(), f"{staging_dir}/components")
        deduplicate_by_component(documents, components).write.parquet(
            f"{staging_dir}/documents"
        )
        write_manifest(spark, staging_dir)


def compress_vectors(
    spark: SparkSession,
    table: str,
    output: str,
    like: str | None = None,
    n_parts: int = 16,
    n_entries: int = 64,
    n_rounds: int = 2,
) -> None:
    """Replace each embedding with a code of one byte per part and its quantization error.

    The output contains the `codes` and their codebooks. With `like`, training is skipped and the
    codebooks of that previous output are reused, so the codes of both outputs are compatible.
    """
    embeddings = _read_with_required_columns(spark, table, "vec_id", "embedding")
    with publishing(spark, output) as staging_dir:
        if like:
            codebooks = Codebooks.load(spark, _stored(spark, like, CODEBOOKS))
        else:
            codebooks = Codebooks.fit(embeddings, n_parts, n_entries, n_rounds)
        codebooks.encode(embeddings).drop("embedding").write.parquet(
            f"{staging_dir}/codes"
        )
        codebooks.save(spark, f"{staging_dir}/{CODEBOOKS}")
        write_manifest(spark, staging_dir)


def restore_vectors(spark: SparkSession, table: str, output: str) -> None:
    """Decode compressed vectors into a table of embeddings using their stored codebooks."""
    codebooks = Codebooks.load(spark, _stored(spark, table, CODEBOOKS))
    decoded = codebooks.decode(
        _read_with_required_columns(spark, f"{table}/codes", "code")
    )
    restored = decoded.withColumn("embedding", decoded["decoded"].cast("array<float>"))
    with publishing(spark, output) as staging_dir:
        restored.drop("code", "decoded").write.parquet(staging_dir)


def _read_with_required_columns(
    spark: SparkSession, path: str, *required_columns: str
) -> DataFrame:
    require_input(spark, path)
    df = spark.read.parquet(path)
    if missing := [name for name in required_columns if name not in df.columns]:
        raise ValueError(f"{path} has no column {' or '.join(missing)}")
    return df


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _stored(spark: SparkSession, output: str, filename: str) -> str:
    validate_manifest(spark, output)
    return f"{output}/{filename}"
