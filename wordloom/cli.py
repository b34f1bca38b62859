"""Command-line interface: `python -m wordloom <command> ...`."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import wordloom
from wordloom import queries
from wordloom.jobs import (
    articles,
    deliveries,
    indexing,
    pair_statistics,
    segments,
    stripe_tables,
)
from wordloom.jobs.editable_index import editable_term_index
from wordloom.jobs.incremental_pairs import PairCountTable
from wordloom.operators.dumps import STANDARD_ENVELOPE, Envelope
from wordloom.operators.keywords import KeywordLists
from wordloom.operators.lines import LINE_KEY
from wordloom.operators.sections import STANDARD_HEADERS, HeaderFormat
from wordloom.session import build_session
from wordloom.sources.filesystem import publishing, require_input
from wordloom.sources.index_store import (
    DOCUMENT_POSTINGS_SCHEMA,
    LINE_POSTINGS_SCHEMA,
    StoredIndex,
)
from wordloom.sources.sorted_parts import SortedParts
from wordloom.sources.tables import ensure_parallelism, read_table
from wordloom.streaming.arrivals import FILES_PER_BATCH, read_input_stream
from wordloom.streaming.indexes import LineIndex, NamedIndex
from wordloom.streaming.keywords import EditedKeywordIndex, KeywordRanking
from wordloom.streaming.search import SearchAlerts, TermAnswers
from wordloom.streaming.word_statistics import DailyWordCounts, NextWordFrequencies

# Batch jobs whose only arguments are a partition count, an input path and an output path.
FILE_JOBS = {
    "pairs": pair_statistics.count_pairs,
    "stripes": pair_statistics.count_stripes,
    "relfreq-occurrences": pair_statistics.share_by_occurrences,
    "relfreq-successors": pair_statistics.share_by_successors,
    "line-index": indexing.build_line_index,
    "merge-segments": segments.merge_segments,
}
# Streaming jobs, each with the static inputs it takes after the session and store path.
STREAM_JOBS = {
    "next-words": (NextWordFrequencies, ()),
    "daily-words": (DailyWordCounts, ()),
    "line-index": (LineIndex, ()),
    "named-index": (NamedIndex, ()),
    "keyword-ranking": (KeywordRanking, ("keyword_lists",)),
    "keyword-edits": (EditedKeywordIndex, ("keyword_lists", "articles")),
    "term-answers": (TermAnswers, ("index",)),
    "search-alerts": (SearchAlerts, ("saved_searches",)),
}
STORE_DIR = "_store"
POSITIONAL_ARGS = {
    "parts": {"type": int, "help": "number of output parts"},
    "input": {"help": "file or folder to read"},
    "output": {"help": "folder to create"},
    "table": {"help": "Parquet file or folder to read"},
    "shards": {"nargs": "+", "help": "files or folders with one article to a line"},
    "inputs": {"nargs": "+", "help": "files, folders or glob patterns"},
    "index": {"help": "folder written by line-index"},
    "store": {
        "help": "folder of the stored result; created if missing, otherwise continued"
    },
    "load": {"help": "name of the load; one that is applied already is ignored"},
    "term": {"help": "word to look up, exactly as indexed"},
    "keyword": {
        "help": "blank-delimited piece to look for, with its case and punctuation"
    },
    "key": {"help": "column whose equal values share a part"},
    "then_by": {"nargs": "*", "help": "further columns to sort by"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, or 1 if it rejects its arguments or input."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("wordloom").setLevel(logging.INFO)
    try:
        args.run(build_session(f"wordloom {args.command}"), args)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        print(f"wordloom {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in `wordloom.queries`, keyed by name."""
    registry = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        members = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in members:
            has_query_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "folder",
            ]
            if (
                has_query_signature
                and function.__module__ == module.name
                and not name.startswith("_")
            ):
                registry[name] = function
    return registry


def _run_file_job(spark: SparkSession, args: argparse.Namespace) -> None:
    FILE_JOBS[args.command](spark, args.parts, args.input, args.output)


def _verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check that every file fully decodes, and report which are valid and which are corrupt."""
    report = deliveries.verify_files(
        spark, args.inputs, args.output, args.strict, args.since
    )
    print(json.dumps(dict(sorted(report.groupBy("status").count().collect()))))


def _named_index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Index documents identified by header lines, and export one text line per term."""
    header_format = HeaderFormat(args.header_prefix, args.name_start)
    indexing.build_named_index(
        spark,
        args.parts,
        args.input,
        args.output,
        args.input_format,
        header_format,
        args.strict,
    )


def _lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a term's document frequency and tf histogram, and optionally write its postings."""
    key_cols, schema = (
        (["doc"], DOCUMENT_POSTINGS_SCHEMA)
        if args.documents
        else (LINE_KEY, LINE_POSTINGS_SCHEMA)
    )
    if args.exported:
        terms_df = spark.range(1).select(F.lit(args.term).alias("term"))
        key_cols = ["doc"]
        report = indexing.TermReport.of(indexing.look_up_exported(terms_df, args.index))
    else:
        report = indexing.look_up_term(spark, args.index, args.term, schema)
    if args.postings:
        with publishing(spark, args.postings) as staging_path:
            report.postings.select(*key_cols, "tf").orderBy(*key_cols).write.csv(
                staging_path, sep="\t"
            )
    histogram = dict(sorted(report.histogram.collect()))
    print(json.dumps({"term": args.term, "df": report.df, "histogram": histogram}))


def _load_dumps(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse dump shards into an articles table, quarantining malformed lines."""
    shards = articles.read_shards(spark, args.shards)
    loaded = articles.load_articles(
        shards, args.output, Envelope(*args.envelope), args.strict
    )
    print(json.dumps(dict(sorted(loaded.groupBy("status").count().collect()))))


def _rank_keywords(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rank keywords by how many articles in the dump shards mention them, and print the ranking."""
    report = articles.rank_keywords(
        spark, args.shards, args.output, args.keywords, args.strict
    )
    for row in report.orderBy("rank").collect():
        print(json.dumps(row.asDict()))


def _mentions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the articles in a Parquet table that mention a keyword, and print their count."""
    with publishing(spark, args.output) as staging_path:
        matches, n_articles = articles.extract_mentions(
            _read_table(spark, args.table), args.keyword
        )
        matches.write.parquet(staging_path)
    print(json.dumps({"keyword": args.keyword, "n_articles": n_articles}))


def _sort_parts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a Parquet table as sorted partitions, co-locating rows with the same leading key."""
    SortedParts.write(
        _read_table(spark, args.input), args.output, args.parts, args.key, args.then_by
    )


def _export_index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Index a Parquet table by its ID column, and export the index as Hadoop SequenceFiles."""
    documents = ensure_parallelism(_read_table(spark, args.table), args.table)
    indexing.export_document_index(
        documents, args.output, args.parts, args.id, args.text, args.compression
    )


def _import_index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check a Hadoop SequenceFile index for missing blocks, and import it for lookups."""
    indexing.import_document_index(spark, args.parts, args.input, args.output)


def _merge_stripes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sum a Parquet table of successor maps, and write each word's totals in bounded blocks."""
    stripe_tables.merge_stripe_tables(
        spark, args.parts, args.input, args.output, args.value, args.onto
    )


def _daily_segments(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one index segment per day from a Parquet table of named documents' lines."""
    segments.write_daily_segments(_read_table(spark, args.table), args.output)


def _add_pair_counts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge one batch of lines from a Parquet table into a persisted pair count table."""
    applied = PairCountTable(spark, args.store).merge_load(
        args.load, _read_table(spark, args.table)
    )
    print(json.dumps({"load": args.load, "applied": applied}))


def _apply_edits(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply one batch of edits from a Parquet table to a persisted article index."""
    index = editable_term_index(spark, args.store)
    edits = _read_table(spark, args.table)
    if args.snapshot:
        index.index_snapshot(_read_table(spark, args.snapshot))
    print(
        json.dumps({"load": args.load, "applied": index.apply_edits(args.load, edits)})
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a corpus directory, and write the result as Parquet.

    Any model, sketch, index or quarantine table the query creates is saved under `_store` in
    the output directory.
    """
    require_input(spark, args.corpus)
    query = discover_queries()[args.name]
    with publishing(spark, args.output) as staging_path:
        accepts_store = "store" in inspect.signature(query).parameters
        options = {"store": f"{staging_path}/{STORE_DIR}"} if accepts_store else {}
        query(spark, args.corpus, **options).write.parquet(staging_path, mode="append")


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a persisted result as Parquet files arrive in a directory."""
    require_input(spark, args.inbox)
    job_cls, static_inputs = STREAM_JOBS[args.name]
    job = job_cls(
        spark,
        args.store,
        *[_load_static_input(spark, args, name) for name in static_inputs],
    )
    stream_df = read_input_stream(spark, args.inbox, job.source, args.files_per_batch)
    if args.every:
        job.start(stream_df, args.every).awaitTermination()
    else:
        job.catch_up(stream_df)


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    require_input(spark, path)
    return spark.read.parquet(path)


def _load_static_input(
    spark: SparkSession, args: argparse.Namespace, name: str
) -> DataFrame | KeywordLists | StoredIndex:
    option = "index" if name == "index" else "corpus"
    if not getattr(args, option):
        raise ValueError(f"{args.name} needs --{option}")
    if name == "index":
        return StoredIndex(spark, args.index)
    table = read_table(spark, args.corpus, name)
    return KeywordLists(table) if name == "keyword_lists" else table


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wordloom", description=wordloom.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(FILE_JOBS.get(name, handler)).splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(run=handler)
        for positional in positionals:
            command.add_argument(positional, **POSITIONAL_ARGS[positional])
        return command

    for name in FILE_JOBS:
        add_command(name, _run_file_job, "parts", "input", "output")

    verify = add_command("verify", _verify, "inputs", "output")
    verify.add_argument("--strict", action="store_true", help="fail on damaged files")
    verify.add_argument(
        "--since", help="earlier output, whose unchanged sound files are trusted"
    )

    named_index = add_command("named-index", _named_index, "parts", "input", "output")
    named_index.add_argument(
        "--input-format", choices=indexing.INPUT_FORMATS, default="text"
    )
    named_index.add_argument("--header-prefix", default=STANDARD_HEADERS.prefix)
    named_index.add_argument(
        "--name-start", type=int, default=STANDARD_HEADERS.name_start
    )

    lookup = add_command("lookup", _lookup, "index", "term")
    lookup.add_argument("--postings", help="folder to create for the term's postings")
    index_type = lookup.add_mutually_exclusive_group()
    index_type.add_argument(
        "--documents", action="store_true", help="open an imported index instead"
    )
    index_type.add_argument(
        "--exported", action="store_true", help="open sequence files instead"
    )

    load = add_command("load-dumps", _load_dumps, "shards", "output")
    widths = (STANDARD_ENVELOPE.opening, STANDARD_ENVELOPE.closing)
    load.add_argument(
        "--envelope", type=int, nargs=2, default=widths, metavar=("OPEN", "CLOSE")
    )
    rank = add_command("rank-keywords", _rank_keywords, "shards", "output")
    rank.add_argument("--keywords", nargs="+", default=articles.LANGUAGES)
    for command in (named_index, load, rank):
        command.add_argument(
            "--strict", action="store_true", help="fail on malformed lines"
        )

    export = add_command("export-index", _export_index, "parts", "table", "output")
    export.add_argument("--id", default="doc_id", help="column of integer ids")
    export.add_argument("--text", default="text", help="column of texts")
    export.add_argument(
        "--compression", help="codec for blocks of records, such as snappy"
    )

    merge = add_command("merge-stripes", _merge_stripes, "parts", "input", "output")
    merge.add_argument("--value", default="n", help="field of the entries to add up")
    merge.add_argument("--onto", help="earlier output, whose sums are added in")

    add_command("import-index", _import_index, "parts", "input", "output")
    add_command("mentions", _mentions, "table", "keyword", "output")
    add_command("sort-parts", _sort_parts, "parts", "input", "output", "key", "then_by")
    add_command("daily-segments", _daily_segments, "table", "output")
    add_command("add-pair-counts", _add_pair_counts, "store", "load", "table")
    edits = add_command("apply-edits", _apply_edits, "store", "load", "table")
    edits.add_argument(
        "--snapshot", help="table of the articles before any edit; indexed once"
    )

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("corpus", help="folder of Parquet tables")
    query.add_argument("output", **POSITIONAL_ARGS["output"])

    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=STREAM_JOBS)
    stream.add_argument("inbox", help="folder in which files arrive")
    stream.add_argument("store", **POSITIONAL_ARGS["store"])
    stream.add_argument(
        "--corpus", help="folder with the keyword lists, searches or articles"
    )
    stream.add_argument("--index", **POSITIONAL_ARGS["index"])
    stream.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    stream.add_argument(
        "--every", help="keep running, e.g. '1 minute'; else stop when caught up"
    )
    return parser
