"""Training examples from conversations: one for each reply, with all earlier turns as context.

Everything is built from Spark's own functions; no Python runs on the executors.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.errors import ListTooLongError
from wordloom.llm.frames import null_to_empty
from wordloom.plans.sizing import repartition_by_keys

ASSISTANT_ROLE = "assistant"
# The total size of a conversation's examples is quadratic in its length, so each task generates
# them in batches of at most this many.
EXAMPLES_PER_BATCH = 32
# An executor with 3 GB and two cores can expand conversations of this size, but not twice as large.
MAX_CONVERSATION_BYTES = 16 * 2**20


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats each turn as `turn_start`, role, `text_start`, text, `turn_end`.

    If a role or text contains one of these delimiters or a `reserved` control string, it is
    escaped with a backslash after its first character: `</s>` becomes `<\\/s>`. Sequences that
    already look escaped get another backslash, so escaping is reversible. Other text is unchanged.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: Sequence[str] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self):
        leading_chars = {"\\", *(control[:1] for control in self.controls)}
        if any(
            len(c) < 2 or c[0] == "\\" or leading_chars & set(c[1:])
            for c in self.controls
        ):
            raise ValueError(
                "a control string needs two characters or more, no backslash, and no first"
                " character of any control string after its own"
            )
        if any(a.startswith(b) for a, b in permutations(self.controls, 2)):
            raise ValueError("no control string may start with another")

    @property
    def controls(self) -> tuple[str, ...]:
        """All strings that must not occur in a formatted role or text."""
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """The text, free of control strings."""
        return F.regexp_replace(text, self._opener(r"\\*+"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Undo `escape`."""
        return F.regexp_replace(text, self._opener(r"\\++") + r"\\", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into an array of the original (role, text) turns."""

        def parse_turn(turn: Column) -> Column:
            header = F.substring_index(turn, self.text_start, 1)
            return F.struct(
                self.unescape(F.substring_index(header, self.turn_start, -1)).alias(
                    "role"
                ),
                self.unescape(F.substring_index(turn, self.text_start, -1)).alias(
                    "text"
                ),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def _opener(self, backslashes: str) -> str:
        """A pattern for a control string's first character, if backslashes and the rest follow."""
        alternatives = (
            f"{re.escape(c[0])}(?={backslashes}{re.escape(c[1:])})"
            for c in self.controls
        )
        return f"({'|'.join(alternatives)})"


DEFAULT_TEMPLATE = ChatTemplate()


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    keep_unanswered: bool = False,
    max_bytes: int = MAX_CONVERSATION_BYTES,
) -> DataFrame:
    """Build one example per assistant turn from rows of (conv_id, turn, role, text).

    Returns conv_id, example_no (1-based), n_examples, text, loss_start, loss_end, and is_spread
    (whether the conversation is split across tasks). The text is the formatted conversation up to
    and including the reply. The loss mask covers only that reply's text, as 0-based code point
    offsets with an exclusive end. With `keep_unanswered`, a conversation that does not end in a
    reply gets a final example with all its turns and an empty mask.

    Rows are ordered by turn (nulls last), role and text; duplicate rows are kept as repeated turns.
    Null roles and texts are treated as empty, and rows with a null conv_id form one conversation.
    Other columns are ignored, and empty input returns no rows. The last example contains the whole
    conversation, so one larger than `max_bytes` raises `ListTooLongError` with its ID before any
    transcript is built.
    """
    _validate_conversation_sizes(turns, template, max_bytes)
    transcripts = _build_transcripts(turns, template, keep_unanswered)
    is_long = F.size("targets") > EXAMPLES_PER_BATCH
    batch_starts = F.explode(
        F.sequence(F.lit(0), F.size("targets") - 1, F.lit(EXAMPLES_PER_BATCH))
    )
    # Most conversations fit in a single batch and are expanded without another shuffle.
    single_batch = transcripts.filter(~is_long).withColumn("first", F.lit(0))
    multi_batch = repartition_by_keys(
        transcripts.filter(is_long).withColumn("first", batch_starts),
        "conv_id",
        "first",
    )
    return _explode_examples(single_batch, is_spread=False).union(
        _explode_examples(multi_batch, is_spread=True)
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Read each conversation back from its examples, for comparison with its source.

    n_turns and turns_sha256 (of role, newline, text, newline per turn) come from the last example.
    loss_chars and loss_sha256 cover the unescaped text under all masks, in order. formatted_chars
    is the length of all examples together.
    """
    # Audit the two groups separately so that co-located conversations need no further shuffle.
    colocated, distributed = (
        examples.filter(F.col("is_spread") == flag) for flag in (False, True)
    )
    return _compute_audit(colocated, template).union(
        _compute_audit(distributed, template)
    )


def _validate_conversation_sizes(
    turns: DataFrame, template: ChatTemplate, max_bytes: int
) -> None:
    delimiter_length = len(
        template.turn_start + template.text_start + template.turn_end
    )
    n_bytes = F.sum(
        F.octet_length(null_to_empty("role"))
        + F.octet_length(null_to_empty("text"))
        + delimiter_length
    )
    sizes = turns.groupBy("conv_id").agg(n_bytes.alias("n_bytes"))
    if (
        largest := sizes.filter(F.col("n_bytes") > max_bytes)
        .orderBy(F.desc("n_bytes"))
        .first()
    ):
        raise ListTooLongError(
            f"conversation {largest.conv_id} has {largest.n_bytes:,} bytes, and one example may hold"
            f" {max_bytes:,}. Nothing is cut short: give its parts ids of their own, or raise"
            " `max_bytes` if the executors have more than 3 GB"
        )


def _explode_examples(batches: DataFrame, is_spread: bool) -> DataFrame:
    batch_end = F.least(F.col("first") + EXAMPLES_PER_BATCH, F.size("targets"))
    example_numbers = F.when(batch_end > 0, F.sequence(F.col("first") + 1, batch_end))
    target = F.element_at("targets", F.col("example_no"))
    return batches.withColumn("example_no", F.explode(example_numbers)).select(
        "conv_id",
        "example_no",
        F.size("targets").alias("n_examples"),
        F.substring("transcript", 1, target.end.cast("int")).alias("text"),
        target.loss_start.alias("loss_start"),
        target.loss_end.alias("loss_end"),
        F.lit(is_spread).alias("is_spread"),
    )


def _compute_audit(examples: DataFrame, template: ChatTemplate) -> DataFrame:
    start = F.col("loss_start").cast("int")
    end = F.col("loss_end").cast("int")
    is_last = F.col("example_no") == F.col("n_examples")
    parsed = examples.select(
        "conv_id",
        "example_no",
        F.length("text").alias("n_chars"),
        template.unescape(F.substring("text", start + 1, end - start)).alias("trained"),
        F.when(is_last, template.read_turns(F.col("text"))).alias("turns"),
    )
    serialized_turns = F.transform(
        "turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))
    )
    sorted_replies = F.sort_array(F.collect_list(F.struct("example_no", "trained")))
    totals = parsed.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(serialized_turns, ""), 256)).alias("turns_sha256"),
        F.array_join(sorted_replies["trained"], "").alias("trained"),
        F.sum("n_chars").alias("formatted_chars"),
    )
    return totals.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _build_transcripts(
    turns: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> DataFrame:
    """Each conversation formatted once, with the end and the mask of each of its examples."""
    normalized_turns = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    header = F.concat(
        F.lit(template.turn_start),
        template.escape(F.col("role")),
        F.lit(template.text_start),
    )
    body = template.escape(F.col("text"))
    formatted = F.concat(header, body, F.lit(template.turn_end))
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    turns_with_offsets = normalized_turns.withColumns(
        {
            "end": F.sum(F.length(formatted)).over(cumulative_window),
            "is_last": F.lead("role").over(turn_window).isNull(),
        }
    )

    is_reply = F.col("role") == ASSISTANT_ROLE
    loss_end = F.col("end") - len(template.turn_end)
    loss_start = loss_end - F.when(is_reply, F.length(body)).otherwise(0)
    target = F.struct("end", loss_start.alias("loss_start"), loss_end.alias("loss_end"))
    is_target = is_reply | (F.col("is_last") & F.lit(keep_unanswered))
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("end", formatted.alias("formatted")))
    )
    return turns_with_offsets.groupBy("conv_id").agg(
        F.array_join(sorted_turns["formatted"], "").alias("transcript"),
        F.sort_array(F.collect_list(F.when(is_target, target))).alias("targets"),
    )
