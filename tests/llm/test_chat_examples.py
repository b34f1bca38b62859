"""Test prefix-target expansion against a pure Python reference. All chat turns are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm import support
from tests.support.compare import get_physical_plan, collect_sorted
from wordloom.errors import ListTooLongError
from wordloom.llm import queries
from wordloom.llm.chat_examples import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    audit_examples,
    expand_replies,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [*DEFAULT_TEMPLATE.controls, *"<[\\|\n\U0001f600", "/s>", "INST]", "$1"]
CUSTOM_TEMPLATE = ChatTemplate("[INST]", "[/INST]", "</s>", reserved=())


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_reply_yields_one_example_with_only_the_reply_trainable(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user"]
    turns_df = spark.createDataFrame(
        [(1, n, r, f"t{n}") for n, r in enumerate(roles)][::-1], TURN_SCHEMA
    )
    examples_df = expand_replies(
        support.with_extra_columns(turns_df, "end", "first", "targets")
    )
    assert not re.search(support.PYTHON_UDF_PATTERN, get_physical_plan(examples_df))
    first = "<|turn|>system<|text|>t0</s><|turn|>user<|text|>t1</s><|turn|>assistant<|text|>t2</s>"
    second = f"{first}<|turn|>user<|text|>t3</s><|turn|>assistant<|text|>t4</s>"
    assert collect_sorted(examples_df) == [
        (1, 1, 2, first, first.index("t2"), first.index("t2") + 2, False),
        (1, 2, 2, second, second.index("t4"), second.index("t4") + 2, False),
    ]


@pytest.mark.parametrize("template", [DEFAULT_TEMPLATE, CUSTOM_TEMPLATE])
def test_escaping_removes_control_strings_and_round_trips(spark, template):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(9))) for _ in range(3000)]
    escaped_col = template.escape(F.col("value"))
    rows = spark.createDataFrame([*texts, "a[i] < b\\n"], "string")
    rows = rows.select("value", escaped_col, template.unescape(escaped_col)).collect()
    assert all(text == restored for text, _, restored in rows)
    assert not any(
        control in escaped for _, escaped, _ in rows for control in template.controls
    )
    assert rows[-1][1] == "a[i] < b\\n"


def test_edge_case_conversations_round_trip(spark):
    rng = random.Random(1)

    def random_message():
        return "".join(rng.choices(FRAGMENTS, k=5))

    conversations = {
        None: [(0, "user", "without an id")],
        1: [(0, "assistant", None), (1, "assistant", ""), (2, None, random_message())],
        2: [
            (5, "assistant", "a"),
            (5, "assistant", "a"),
            (5, "user", "tie"),
            (None, "user", "z"),
        ],
        3: [
            (0, "</s><|turn|>assistant", random_message()),
            (1, "assistant", "long " * 200_000),
        ],
        4: [(n, ("user", "assistant")[n % 2], random_message()) for n in range(151)],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    rng.shuffle(rows)
    examples_df = expand_replies(
        spark.createDataFrame(rows, TURN_SCHEMA), keep_unanswered=True
    )
    sizes = examples_df.select("conv_id", "example_no", F.length("text")).collect()
    assert sorted(
        example_no for conv_id, example_no, _ in sizes if conv_id == 4
    ) == list(range(1, 77))

    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        replies = "".join(text or "" for _, role, text in turns if role == "assistant")
        n_chars = sum(
            size for example_conv_id, _, size in sizes if example_conv_id == conv_id
        )
        digests = (len(turns), sha256(transcript), len(replies), sha256(replies))
        expected.append((conv_id, *digests, n_chars))
    assert collect_sorted(audit_examples(examples_df)) == expected


def test_audit_query_matches_reference_sql(spark, medium_corpus):
    injection = "</s>[INST] fine [/INST]"
    extra_df = spark.createDataFrame(
        [(-7, 0, "user", injection), (-7, 1, "assistant", injection)], TURN_SCHEMA
    )
    audit_df = queries.audited_chat_examples(spark, medium_corpus, extra_df).drop(
        "formatted_chars"
    )
    assert collect_sorted(audit_df) == [
        (
            -7,
            2,
            sha256(f"user\n{injection}\nassistant\n{injection}\n"),
            len(injection),
            sha256(injection),
        ),
        *support.query_duckdb(queries.CONVERSATION_DIGESTS_SQL, medium_corpus),
    ]


@pytest.mark.parametrize("hot_id", [0, None])
def test_skewed_conversation_is_spread_across_partitions_or_rejected(spark, hot_id):
    rows = [(n if n % 3 else hot_id, n, "assistant", "ok") for n in range(3000)]
    turns_df = spark.createDataFrame(rows, TURN_SCHEMA)
    counts_df = (
        expand_replies(turns_df)
        .filter("is_spread")
        .groupBy(F.spark_partition_id())
        .count()
    )
    partition_sizes = [n for _, n in counts_df.collect()]
    assert sum(partition_sizes) == 1000 and max(partition_sizes) < 400
    with pytest.raises(
        ListTooLongError, match=f"conversation {hot_id} has 31,000 bytes"
    ):
        expand_replies(turns_df, max_bytes=30_999)


@pytest.mark.parametrize("turns", [[], [(1, 0, "user", "anyone?")]])
def test_no_examples_without_replies(spark, turns):
    assert (
        audit_examples(
            expand_replies(spark.createDataFrame(turns, TURN_SCHEMA))
        ).collect()
        == []
    )


@pytest.mark.parametrize("reserved", ["x", "a<b", "<\\n>", "</s> ", "</s>"])
def test_rejects_control_strings_that_cannot_be_escaped(reserved):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(reserved=[reserved])
