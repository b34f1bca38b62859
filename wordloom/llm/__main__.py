"""Run a ready-made job over a training corpus or one table, and store its result as Parquet."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wordloom.llm import jobs, queries
from wordloom.session import build_session
from wordloom.sources.filesystem import publishing, require_input

JOBS = {
    "url-verdicts": queries.url_verdicts,
    "page-texts": queries.page_texts,
    "grades": queries.document_grades,
    "near-duplicates": queries.near_duplicate_components,
    "secrets": queries.document_secrets,
    "mix": queries.mixed_documents,
    "pieces": queries.document_pieces,
    "chat-examples": queries.chat_examples,
    "chat-audit": queries.audited_chat_examples,
    "neighbours": queries.nearest_embeddings,
    "top-products": queries.top_quantised_products,
    "resample": queries.resampled_documents,
    "vector-codes": queries.embedding_codes,
    "jaccard-groups": queries.jaccard_components,
}
# Jobs that read a single arbitrary table. Parameters after the output path become CLI options.
TABLE_JOBS = {
    "draw": jobs.draw_documents,
    "drop-overlaps": jobs.drop_overlapping_documents,
    "compress-vectors": jobs.compress_vectors,
    "restore-vectors": jobs.restore_vectors,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return 0 on success, or 1 if the job rejects its arguments or input."""
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("job")
    spark = build_session(f"wordloom {name}")
    try:
        if name in TABLE_JOBS:
            TABLE_JOBS[name](spark, **options)
        else:
            _run_query(spark, name, **options)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        print(f"wordloom.llm {name}: {error}", file=sys.stderr)
        return 1
    return 0


def _run_query(
    spark: SparkSession, name: str, corpus: str, output: str, **options: str
) -> None:
    require_input(spark, corpus)
    with publishing(spark, output) as staging_path:
        JOBS[name](spark, corpus, **options).write.parquet(staging_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wordloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job_fn in (JOBS | TABLE_JOBS).items():
        job_parser = subparsers.add_parser(
            name, help=job_fn.__doc__.splitlines()[0], description=job_fn.__doc__
        )
        if name in TABLE_JOBS:
            job_parser.add_argument("table", help="Parquet file or folder to read")
            for param in list(inspect.signature(job_fn).parameters.values())[3:]:
                flag = param.name.replace("_", "-")
                arg_type = int if param.annotation is int else str
                job_parser.add_argument(
                    f"--{flag}", type=arg_type, default=param.default
                )
        else:
            job_parser.add_argument("corpus", help="folder of Parquet tables")
        job_parser.add_argument("output", help="folder to create")
    job_parsers = subparsers.choices
    job_parsers["url-verdicts"].add_argument(
        "--suffix-list", help="Public Suffix List file"
    )
    job_parsers["secrets"].add_argument(
        "--store", help="folder of the ledger, kept between runs"
    )
    job_parsers["pieces"].add_argument("--model-path", help="SentencePiece model file")
    return parser


if __name__ == "__main__":
    sys.exit(main())
