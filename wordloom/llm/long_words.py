"""Segmentation of words that are too long for one lattice, such as DNA or a line of dashes.

A long word is split into overlapping windows, and the lattice segments each distinct window as a
regular word. Two paths are spliced at a piece that both have at the same offset. This is exact for
BPE: a sequence of pieces is a valid merge result if every adjacent pair is, and after such a
splice every adjacent pair comes from a single path. For a unigram model, the path is optimal
within each window.

Paths through repetitive text can be misaligned. The next window then starts at a piece boundary of
the current path and widens until the paths align. These windows are segmented in an extra round.
"""

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.frames import with_arrow_columns
from wordloom.llm.piece_lattice import Lattice
from wordloom.llm.piece_model import UTF8_CONTINUATION_BYTES
from wordloom.plans.joins import lookup_join
from wordloom.sources.filesystem import as_table

# Window size and stride, in bytes.
WINDOW, STRIDE = 64, 48
SPLICE_RESULT_SCHEMA = "ids array<int>, wanted array<string>"


def segment_long_words(words: DataFrame, lattice: Lattice) -> DataFrame:
    """Add an `ids` column of piece ids to a DataFrame of distinct words of any length."""
    piece_lengths = [len(surface) for surface in lattice.model.surfaces]

    def splice_batch(word_batch: pa.Array, path_lists: pa.Array) -> tuple:
        results = []
        for word, window_paths in zip(word_batch, path_lists):
            paths = {row["word"].encode(): row["ids"] for row in window_paths.as_py()}
            results.append(splice_windows(word.as_py().encode(), paths, piece_lengths))
        return [ids for ids, _ in results], [missing for _, missing in results]

    empty_paths = F.array().cast("array<struct<word: string, ids: array<int>>>")
    pending = words.withColumns({"key": F.sha2("word", 256), "paths": empty_paths})
    completed = []
    while True:
        spliced = with_arrow_columns(
            pending, splice_batch, SPLICE_RESULT_SCHEMA, F.col("word"), F.col("paths")
        )
        spliced = as_table(spliced, "long-words")
        completed.append(
            spliced.filter(F.isnotnull("ids")).select(*words.columns, "ids")
        )
        pending = spliced.filter(F.isnull("ids"))
        if pending.isEmpty():
            return reduce(DataFrame.union, completed)
        windows = pending.select("key", F.explode("wanted").alias("word"))
        segmented = lookup_join(
            windows, lattice.segment(windows.select("word")), ["word"]
        )
        new_paths = segmented.groupBy("key").agg(
            F.collect_list(F.struct("word", "ids")).alias("news")
        )
        pending = pending.join(new_paths.hint("merge"), "key")
        pending = pending.withColumn("paths", F.concat("paths", "news")).drop("news")


def splice_windows(
    word: bytes, paths: Mapping[bytes, Sequence[int]], piece_lengths: Sequence[int]
) -> tuple[list[int] | None, list[str]]:
    """Splice the `paths` of a word's windows into one sequence of piece ids.

    Returns (ids, []) on success, or (None, missing windows) if more windows must be segmented.
    """
    ids, boundaries, missing_windows = [], [0], set()

    def align_to_char(offset: int) -> int:
        while offset < len(word) and word[offset] in UTF8_CONTINUATION_BYTES:
            offset += 1
        return min(offset, len(word))

    def try_splice(start: int, end: int, force: bool = False) -> bool:
        new_ids = paths[word[start:end]]
        new_boundaries = list(
            accumulate((piece_lengths[i] for i in new_ids), initial=start)
        )
        for new_idx, (offset, piece_id) in enumerate(zip(new_boundaries, new_ids)):
            idx = bisect_left(boundaries, offset)
            if (
                force
                or not offset
                or (
                    idx < len(ids) and (boundaries[idx], ids[idx]) == (offset, piece_id)
                )
            ):
                ids[idx:], boundaries[idx:] = (
                    new_ids[new_idx:],
                    new_boundaries[new_idx:],
                )
                return True
        return False

    starts = range(0, max(len(word) - WINDOW, 0) + STRIDE, STRIDE)
    spans = [(align_to_char(start), align_to_char(start + WINDOW)) for start in starts]
    if unsegmented := {word[start:end] for start, end in spans} - paths.keys():
        return None, sorted(window.decode() for window in unsegmented)
    for start, end in spans:
        overlap = WINDOW - STRIDE
        is_spliced = try_splice(start, end)
        while not is_spliced:
            overlap *= 2
            aligned_start = boundaries[
                max(bisect_left(boundaries, boundaries[-1] - overlap) - 1, 0)
            ]
            if word[aligned_start:end] in paths:
                is_spliced = try_splice(aligned_start, end)
            else:
                # Continue speculatively so one round requests all windows that appear missing.
                missing_windows.add(word[aligned_start:end].decode())
                is_spliced = try_splice(start, end, force=True)
    return None if missing_windows else ids, sorted(missing_windows)
