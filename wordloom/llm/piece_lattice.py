"""Lattice-based SentencePiece word segmentation using only built-in Spark functions.

Each word's substrings, up to the length of the longest piece, are joined with the piece table. The
matches form the lattice edges, which are grouped by word, and a Viterbi fold finds the lowest-cost
path. A single-byte step is always available at zero cost, so it needs no edge.

For a unigram model, an edge's cost is the total score of its individual bytes minus its own score.
BPE scores are ranks and cannot be meaningfully summed. Instead, an edge earns a reward for each
merge that builds its piece, and each candidate merge in the word outweighs all lower-priority ones
combined. BPE always applies the best available merge, so the same fold reproduces its ids exactly.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.piece_model import PieceModel
from wordloom.plans.lineage import named
from wordloom.plans.sizing import repartition_by_keys

# In bytes. The Viterbi fold is quadratic in word length, so longer words are segmented in
# windows.
MAX_WORD_LENGTH = 256
# Maximum number of merges whose rewards fit in a single bigint.
REWARD_BITS = 62
# Sentinel that terminates every merge list, so that a list with an extra merge compares as smaller.
END_OF_MERGES = 2**31 - 1


class Lattice:
    """Segments words using a model's piece table."""

    def __init__(self, spark: SparkSession, model: PieceModel):
        self.model = model
        self.pieces = spark.createDataFrame(model.piece_table())
        self.byte_ids = F.lit(model.single_byte_ids())

    def segment(
        self, words: DataFrame, group_by: Sequence[str] = (), **aggregates: Column
    ) -> DataFrame:
        """Return (word, `group_by`, `aggregates`, ids) for each distinct, short, non-empty `word`."""
        keys = ["word", *group_by]
        # Only words are shuffled, once. Edges are generated within each partition, already sorted.
        distinct_words = (
            repartition_by_keys(words, *keys)
            .groupBy(*keys)
            .agg(F.count("*"), *named(aggregates))
        )
        edges = self._edges(distinct_words.sortWithinPartitions(*keys))
        edges = edges.withColumns(
            {a: F.when(F.col("end") == 1, F.col(a)) for a in aggregates}
        )
        agg_exprs = {
            "edges": F.collect_list(F.struct("start", "end", "id", "cost")),
            **{name: F.first(name, ignorenulls=True) for name in aggregates},
        }
        if self.model.is_bpe:
            last_merge = F.try_element_at("cost", F.lit(-1)) + F.col("start")
            agg_exprs["offered"] = F.sort_array(F.collect_list(last_merge), asc=False)
            ids_by_rewards = self._viterbi(F.lit(0), _add_rewards, "bigint")
            ids_by_merge_lists = self._viterbi(
                F.array(F.lit(END_OF_MERGES)), _add_merges, "array<int>"
            )
            ids = F.when(F.size("offered") <= REWARD_BITS, ids_by_rewards).otherwise(
                ids_by_merge_lists
            )
        else:
            ids = self._viterbi(
                F.lit(0.0), lambda cost, edge: cost + edge.cost, "double"
            )
        lattices = edges.groupBy(*keys).agg(*named(agg_exprs))
        return lattices.select(*keys, *aggregates, ids.alias("ids"))

    def _edges(self, words: DataFrame) -> DataFrame:
        """Return an edge from `start` to `end` for each multi-byte substring that matches a piece.

        The first byte is also emitted as an edge, so that every word has at least one.
        """
        start = F.col("start")
        end = F.col("end")
        zero = F.lit(0)
        start_bounds = (
            F.greatest(end - length, zero) for length in (self.model.longest_piece, 2)
        )
        return (
            words.withColumn("bytes", F.col("word").cast("binary"))
            .withColumn("end", F.explode(F.sequence(F.lit(1), F.length("bytes"))))
            .withColumn("start", F.explode(F.sequence(*start_bounds)))
            .withColumn("piece", F.substring("bytes", start + 1, end - start))
            .join(F.broadcast(self.pieces), "piece")
        )

    def _viterbi(
        self,
        initial_cost: Column,
        add_cost: Callable[[Column, Column], Column],
        cost_type: str,
    ) -> Column:
        """Return the ids on the lowest-cost path through a word's `edges`; longer edges win ties.

        For each position, `best` holds the last edge of the lowest-cost path to that position. Any
        gap after that edge is filled with single bytes.
        """
        length = F.octet_length("word")

        def forward_step(best: Column, end: Column) -> Column:
            candidates = F.transform(
                F.filter("edges", lambda edge: edge.end == end),
                lambda edge: _path_candidate(
                    add_cost(best[edge.start].cost, edge), end, edge.start, edge.id
                ),
            )
            return F.array_append(best, F.least(F.array_min(candidates), best[end - 1]))

        def backtrack(best: Column) -> Column:
            def backward_step(path: Column, _: Column) -> Column:
                last_edge = best[path.start]
                byte = F.substring(F.col("word").cast("binary"), path.start, 1)
                byte_id = self.byte_ids[F.conv(F.hex(byte), 16, 10).cast("int")]
                via_edge = _path(
                    last_edge.start, F.array_prepend(path.ids, last_edge.id)
                )
                via_byte = _path(path.start - 1, F.array_prepend(path.ids, byte_id))
                at_edge_end = last_edge.negated_end == -path.start
                return (
                    F.when(path.start == 0, path)
                    .when(at_edge_end, via_edge)
                    .otherwise(via_byte)
                )

            empty_path = _path(length, F.array()).cast(
                "struct<start: int, ids: array<int>>"
            )
            return F.aggregate(best, empty_path, backward_step).ids

        candidate_type = (
            f"struct<cost: {cost_type}, negated_end: int, start: int, id: int>"
        )
        initial_best = F.array(
            _path_candidate(initial_cost, F.lit(0), F.lit(0), F.lit(0)).cast(
                candidate_type
            )
        )
        return F.aggregate(
            F.sequence(F.lit(1), length), initial_best, forward_step, backtrack
        )


def _path_candidate(
    cost: Column, end: Column, start: Column, piece_id: Column
) -> Column:
    """Build a struct that sorts by lowest cost, then latest end, then earliest start."""
    return F.struct(
        *named({"cost": cost, "negated_end": -end, "start": start, "id": piece_id})
    )


def _path(start: Column, ids: Column) -> Column:
    return F.struct(start.alias("start"), ids.alias("ids"))


def _add_rewards(cost: Column, edge: Column) -> Column:
    """Subtract the rewards for an edge's merges from `cost`.

    The lowest-priority merge in `offered` is worth 2, and each higher-priority one doubles that.
    """

    def subtract_reward(acc: Column, merge: Column) -> Column:
        position = F.array_position("offered", merge + edge.start).cast("int")
        return acc - F.call_function("shiftleft", F.lit(1).cast("long"), position)

    return F.aggregate(edge.cost, cost, subtract_reward)


def _add_merges(cost: Column, edge: Column) -> Column:
    """Add an edge's merges to the sorted merge list `cost`.

    Merge lists compare in the same order as their rewards. They are slower but have no size limit.
    """
    return F.sort_array(
        F.concat(cost, F.transform(edge.cost, lambda merge: merge + edge.start))
    )
