"""Markov chain text generation from the bigram frequencies of a corpus.

Every occurrence of a transition in the corpus (from a line start or a word, to a word or a line
end) gets a sample index, stored as `ticket`. The indices of a word's outgoing transitions are
contiguous. Each generated line is a random walk that samples an index from its last word's range
and follows the corresponding transition.

A bounded number of the most frequent transitions are broadcast, so walks can follow them without
a shuffle. A walk that samples a rarer transition is deferred to the next pass, where it is
cogrouped with the page (a fixed-size index range) containing it. Indices are sampled uniformly, so
frequent words do not skew the pages. Pages are shuffled once and reused by every pass. Deferred
walks do not carry their words along; each pass's text segments are concatenated at the end.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.errors import require_positive
from wordloom.functions.arrays import pairs_at_distance
from wordloom.operators.lines import tokenize
from wordloom.plans.joins import LookupTable
from wordloom.plans.ranking import compute_running_totals
from wordloom.plans.sizing import repartition_by_keys
from wordloom.sources.filesystem import as_table

# Marks both the start and the end of a line. It sorts first, so its sample indices start at 0.
BOUNDARY_TOKEN = ""
PAGE_TICKETS = 2**20
# Late passes have few walks left, so they read only the ranges of a page that hold their indices.
TICKETS_PER_RANGE = 2**10
LINES_PER_TASK = STEPS_PER_TASK = 2**20
# Walk state: length so far, text from the last pass, and next sample index (END_OF_WALK if done).
WALKS_SCHEMA = "line_no bigint, length bigint, piece string, ticket bigint"
END_OF_WALK = -1


def generate_lines(
    lines: DataFrame, seed: int = 0, common_steps: int = 1_000_000
) -> DataFrame:
    """Generate one line (line_no, words) of unbounded length per input line that has a word.

    The result depends only on the seed and the transition counts, not on input order, partitioning
    or `common_steps`, the maximum number of distinct transitions to broadcast.
    """
    require_positive("common_steps", common_steps)
    spark = lines.sparkSession
    transitions, n_lines = _number_steps(lines)
    frequent_bc = spark.sparkContext.broadcast(
        _collect_frequent_transitions(transitions, common_steps)
    )

    def start_walks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            line_nos = batch["id"].to_numpy()
            lengths = np.zeros_like(line_nos)
            sample_indices = _draw_tickets(
                seed, line_nos, lengths, np.full_like(line_nos, n_lines)
            )
            pending = pa.table(
                {"line_no": line_nos, "length": lengths, "ticket": sample_indices}
            )
            yield from _run_walk_pass(pending, seed, frequent_bc.value).to_batches()

    def resume_walks(pending: pa.Table, page: pa.Table) -> pa.Table:
        return _run_walk_pass(
            pending, seed, page.sort_by("end").combine_chunks(), frequent_bc.value
        )

    n_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_lines / LINES_PER_TASK)
    )
    walks = spark.range(1, n_lines + 1, numPartitions=n_tasks).mapInArrow(
        start_walks, WALKS_SCHEMA
    )
    page_ids = F.expr(
        f"sequence((end - n) div {PAGE_TICKETS}, (end - 1) div {PAGE_TICKETS})"
    )
    n_tasks = max(n_tasks, math.ceil(transitions.count() / STEPS_PER_TASK))
    pages = transitions.withColumn("page", F.explode(page_ids)).repartition(
        n_tasks, "page"
    )
    pages = pages.sortWithinPartitions("page", "end").persist(
        StorageLevel.MEMORY_AND_DISK
    )
    range_id = F.expr(f"ticket div {TICKETS_PER_RANGE} AS stretch")
    pass_outputs = []
    try:
        while True:
            pass_outputs.append(as_table(walks, "walks"))
            pending = (
                pass_outputs[-1].filter(F.col("ticket") != END_OF_WALK).drop("piece")
            )
            pending = pending.withColumn("page", F.expr(f"ticket div {PAGE_TICKETS}"))
            wanted = LookupTable(
                pending.select("page", range_id).distinct(), ["page", "stretch"]
            )
            if not wanted.n_bytes:
                return _assemble_lines(reduce(DataFrame.union, pass_outputs))
            pages_to_read = (
                _prune_transition_pages(pages, wanted) if wanted.is_small else pages
            )
            by_page = pending.repartition(n_tasks, "page").groupBy("page")
            walks = by_page.cogroup(pages_to_read.groupBy("page")).applyInArrow(
                resume_walks, WALKS_SCHEMA
            )
    finally:
        pages.unpersist()


def _prune_transition_pages(pages: DataFrame, wanted: LookupTable) -> DataFrame:
    """Filter to the `wanted` pages, dropping transitions contained in a single unneeded range."""
    first_range, last_range = (
        F.expr(f"(end - {offset}) div {TICKETS_PER_RANGE}") for offset in ("n", "1")
    )
    matched_pages = pages.join(F.broadcast(wanted.table.select("page")), "page", "semi")
    range_flags = F.broadcast(wanted.table.withColumn("is_wanted", F.lit(True)))
    flagged = matched_pages.withColumn("stretch", last_range).join(
        range_flags, wanted.keys, "left"
    )
    return flagged.filter(F.col("is_wanted") | (first_range < last_range)).select(
        pages.columns
    )


def _number_steps(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct transitions with their index ranges, and the number of lines with a word.

    A transition covers the sample indices [end - n, end). It leads to `word`, whose outgoing
    transitions cover [first_onward, first_onward + n_onward).
    """
    padded = F.concat(
        F.array(F.lit(BOUNDARY_TOKEN)), "words", F.array(F.lit(BOUNDARY_TOKEN))
    ).alias("marked")
    pairs = F.inline(pairs_at_distance(F.col("marked"))).alias("before", "word")
    bigrams = (
        tokenize(lines)
        .select(padded)
        .select(pairs)
        .filter(F.concat("before", "word") != BOUNDARY_TOKEN)
    )
    counts = bigrams.groupBy("before", "word").agg(F.count("*").alias("n"))
    transitions, _ = compute_running_totals(counts, ["before", "word"], F.col("n"))
    transitions = transitions.withColumnRenamed("running_total", "end")
    outgoing_ranges = transitions.groupBy(F.col("before").alias("word")).agg(
        F.min(F.col("end") - F.col("n")).alias("first_onward"),
        F.sum("n").alias("n_onward"),
    )
    range_lookup = LookupTable(outgoing_ranges, ["word"], load="n_onward")
    start_row = range_lookup.table.filter(F.col("word") == BOUNDARY_TOKEN).first()
    indexed = as_table(
        range_lookup.onto_stored(transitions.select("word", "n", "end")), "steps"
    )
    return indexed, start_row.n_onward if start_row else 0


def _collect_frequent_transitions(transitions: DataFrame, limit: int) -> pa.Table:
    """Collect at most `limit` of the most frequent transitions, in whole log2(count) buckets."""
    bucket = F.floor(F.log2("n"))
    histogram = sorted(transitions.groupBy(bucket).count().collect(), reverse=True)
    within_limit = np.cumsum([n_transitions for _, n_transitions in histogram]) <= limit
    frequent = transitions.filter(
        bucket.isin([row[0] for row in histogram[: within_limit.sum()]])
    )
    return frequent.toArrow().sort_by("end").combine_chunks()


def _run_walk_pass(
    pending: pa.Table, seed: int, *transition_tables: pa.Table
) -> pa.Table:
    """Extend the pending walks with each transition table in turn, returning WALKS_SCHEMA rows."""
    empty_lists = pa.array([[]] * len(pending), pa.list_(pa.string()))
    walks = pending.append_column("words", empty_lists)
    for transitions in transition_tables:
        walks = _extend_walks(walks, transitions, seed)
    walks = walks.append_column("piece", pc.binary_join(walks["words"], " "))
    return walks.select(["line_no", "length", "piece", "ticket"])


def _assemble_lines(pieces: DataFrame) -> DataFrame:
    """Concatenate the text segments from all passes into (line_no, words)."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("length", "piece")))["piece"]
    by_line = repartition_by_keys(
        pieces.filter(F.col("piece") != ""), "line_no"
    ).groupBy("line_no")
    return by_line.agg(F.split(F.array_join(sorted_pieces, " "), " ").alias("words"))


def _extend_walks(walks: pa.Table, transitions: pa.Table, seed: int) -> pa.Table:
    """Extend each walk until it ends or samples an index missing from the sorted `transitions`."""
    if not walks.num_rows or not transitions.num_rows:
        return walks
    n = transitions["n"].to_numpy()
    end = transitions["end"].to_numpy()
    first_outgoing = transitions["first_onward"].to_numpy()
    n_outgoing = transitions["n_onward"].to_numpy()
    line_nos = walks["line_no"].to_numpy()
    sample_indices = walks["ticket"].to_numpy().copy()
    lengths = walks["length"].to_numpy().copy()
    n_buffered = pc.list_value_length(walks["words"])
    n_emitted = lengths - n_buffered.to_numpy()
    walk_ids = [np.arange(len(walks)).repeat(n_buffered)]
    words = pc.list_flatten(walks["words"]).chunks
    active = np.flatnonzero(sample_indices != END_OF_WALK)
    while len(active):
        matches = np.minimum(
            end.searchsorted(sample_indices[active], "right"), len(end) - 1
        )
        is_found = (end[matches] - n[matches] <= sample_indices[active]) & (
            sample_indices[active] < end[matches]
        )
        # Only BOUNDARY_TOKEN's range starts at index 0, so 0 means the line has ended.
        has_next = is_found & (first_outgoing[matches] > 0)
        sample_indices[active[is_found]] = END_OF_WALK
        active = active[has_next]
        matches = matches[has_next]
        lengths[active] += 1
        offsets = _draw_tickets(
            seed, line_nos[active], lengths[active], n_outgoing[matches]
        )
        sample_indices[active] = first_outgoing[matches] + offsets
        walk_ids.append(active)
        words += transitions["word"].take(matches).chunks
    sort_order = np.argsort(np.concatenate(walk_ids), kind="stable")
    sorted_words = (
        pa.chunked_array(words, pa.string()).take(sort_order).combine_chunks()
    )
    word_lists = pa.ListArray.from_arrays(
        np.append(0, (lengths - n_emitted).cumsum()), sorted_words
    )
    return pa.table(
        {
            "line_no": line_nos,
            "length": lengths,
            "words": word_lists,
            "ticket": sample_indices,
        }
    )


def _draw_tickets(
    seed: int, line_nos: np.ndarray, places: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Hash each (seed, line number, word position) to a deterministic integer in [0, limit)."""
    state = np.full(len(line_nos), seed % 2**64, np.uint64)
    for hash_input in (np.ones_like(line_nos), line_nos, places):
        # The mixing function of SplitMix64.
        state += hash_input.astype(np.uint64) * 0x9E3779B97F4A7C15
        state = (state ^ state >> 30) * 0xBF58476D1CE4E5B9
        state = (state ^ state >> 27) * 0x94D049BB133111EB
        state ^= state >> 31
    return (state % limits.astype(np.uint64)).astype(np.int64)
