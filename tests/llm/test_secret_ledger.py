"""Test secret detection against reference regexes, and the ledger's incremental scanning.

All credentials in these tests are fake.
"""

import hashlib
import random
import re

import pytest

from tests.llm import support
from tests.support import corpora
from tests.support.compare import collect_sorted
from wordloom.llm import queries
from wordloom.llm.__main__ import main
from wordloom.llm.secret_ledger import BASE_RULES, DEFAULT_RULES, BlobLedger, Rule

VERSION_SCHEMA = "commit long, path string, text string"
ACCESS_KEY = "AKIA" + "TEST" * 3
DIGEST = "0123456789abcdef" * 2
FRAGMENTS = [
    *("token", "PassWord", "api_key", "apikey", "ſecret", "toKen", "AKIA", "AKIA123"),
    *(
        "=",
        " = ",
        ":",
        '"',
        "'",
        " ",
        "\t",
        "\n",
        "\U0001f511",
        "short",
        "long-enough.value",
    ),
    *(ACCESS_KEY, DIGEST, DIGEST[1:], DIGEST.upper()),
]


def reference_report(doc_id, text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = {
        "assign": [
            m
            for m in re.finditer(assignment_pattern, text, re.A | re.I)
            if len(m[2]) >= 8
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32],
    }
    spans = sorted(
        ((kind, *m.span()) for kind in matches for m in matches[kind]),
        key=lambda s: s[1],
    )
    spans_str = ",".join(":".join(map(str, span)) for span in spans)
    return (
        doc_id,
        *map(len, matches.values()),
        hashlib.sha256(spans_str.encode()).hexdigest(),
        spans_str,
    )


@pytest.mark.parametrize("corpus_kind", ["sample", "odd", "empty"])
def test_query_matches_python_reference(spark, medium_corpus, tmp_path, corpus_kind):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(300)]
    texts += [
        None,
        "",
        "token=token= abcdefghij",
        "x " * 10**6 + DIGEST,
        *texts[:1] * 150,
    ]
    edge_case_docs = list(enumerate(texts)) if corpus_kind == "odd" else []
    corpus_dir = support.write_corpus(tmp_path, documents=edge_case_docs)
    corpus_dir = medium_corpus if corpus_kind == "sample" else corpus_dir
    documents = corpora.read(corpus_dir, "documents")
    expected = sorted(
        reference_report(row["doc_id"], row["text"] or "") for row in documents
    )
    assert collect_sorted(queries.document_secrets(spark, corpus_dir)) == expected


def test_scans_only_new_blob_rule_pairs(spark, tmp_path, no_broadcast):
    initial_rows = [
        (1, "a", f"key {ACCESS_KEY}"),
        (1, "b", "clean"),
        (2, "copy", f"key {ACCESS_KEY}"),
    ]
    updated_rows = [
        *initial_rows,
        (3, "a", "key removed"),
        (3, "moved", f"key {ACCESS_KEY}"),
    ]
    initial_df, updated_df = (
        spark.createDataFrame(rows, VERSION_SCHEMA)
        for rows in (initial_rows, updated_rows)
    )
    key_columns = ["commit", "path"]
    assert (
        BlobLedger(spark, str(tmp_path), BASE_RULES).update(initial_df, key_columns)
        == 2 * 3
    )
    assert (
        BlobLedger(spark, str(tmp_path), BASE_RULES).update(updated_df, key_columns)
        == 1 * 3
    )

    revised_ledger = BlobLedger(
        spark, str(tmp_path), [BASE_RULES[0], Rule("access", "AKIA|removed")]
    )
    assert revised_ledger.update(updated_df, key_columns) == 3 * 1
    assert revised_ledger.update(updated_df, key_columns) == 0
    assert collect_sorted(
        revised_ledger.scan(updated_df, key_columns), *key_columns, "findings"
    ) == [
        (1, "a", [("access", 4, 8)]),
        (1, "b", []),
        (2, "copy", [("access", 4, 8)]),
        (3, "a", [("access", 4, 11)]),
        (3, "moved", [("access", 4, 8)]),
    ]


def test_cli_persists_ledger_between_runs(spark, sample_corpus, tmp_path, capsys):
    for output, exit_code in (("first", 0), ("second", 0), ("second", 1)):
        args = [sample_corpus, f"{tmp_path}/{output}", "--store", f"{tmp_path}/ledger"]
        assert main(["secrets", *args]) == exit_code
    assert "already exists" in capsys.readouterr().err
    assert len(list(tmp_path.glob("ledger/load=*"))) == 1
    first_df, second_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("first", "second")
    )
    assert collect_sorted(first_df) == collect_sorted(second_df) != []


def test_redaction_merges_overlaps_and_preserves_all_rows(spark, tmp_path, either_join):
    cases = [
        (None, None),
        ("", ""),
        ("nothing to hide", "nothing to hide"),
        (
            f'\U0001f511 token = "{DIGEST}" and {ACCESS_KEY}',
            '\U0001f511 [SECRET]" and [SECRET]',
        ),
        *[(f"{DIGEST}!", "[SECRET]!")] * 2,
    ]
    rows = [(None, expected, text) for text, expected in cases]
    versions = support.with_extra_columns(
        spark.createDataFrame(rows, VERSION_SCHEMA), "blob", "findings"
    )
    redacted_df = BlobLedger(spark, str(tmp_path)).redact(versions, ["commit"])
    assert redacted_df.columns == versions.columns
    result = redacted_df.collect()
    assert len(result) == len(cases) and all(row.text == row.path for row in result)
    support.assert_extra_columns_preserved(result)


def test_deduplicates_same_key_rows_before_shuffle(
    spark, tmp_path, plans, no_broadcast
):
    rows = [(None, None, f"key {ACCESS_KEY}")] * 500 + [(None, None, None)]
    versions = support.with_extra_columns(
        spark.createDataFrame(rows, VERSION_SCHEMA), "blob", "place", "matches"
    )
    ledger = BlobLedger(spark, str(tmp_path))
    scanned_df = ledger.scan(versions, ["commit", "place"])
    assert any(
        "Partial" in line
        for plan in plans
        for line in plan.splitlines()
        if "GroupLimit" in line
    )
    findings = [("access", 4, 4 + len(ACCESS_KEY))]
    assert collect_sorted(scanned_df, "place", "findings") == [
        ("place", []),
        *[("place", findings)] * 500,
    ]
    assert ledger.scan(versions.limit(0), ["commit"]).collect() == []


def redacted_texts(spark, ledger_dir, texts):
    versions = spark.createDataFrame(
        [(n, "", text) for n, text in enumerate(texts)], VERSION_SCHEMA
    )
    redacted_df = BlobLedger(spark, str(ledger_dir)).redact(versions, ["commit"])
    return [text for _, text in collect_sorted(redacted_df, "commit", "text")]


def test_redacts_private_key_including_body(spark, tmp_path):
    header, footer = (
        f"-----{marker} TEST PRIVATE KEY-----" for marker in ("BEGIN", "END")
    )
    body_line = "Not+A/Key" * 7
    private_keys = [
        f"{header}\n{body_line}\nxy==\n{footer}",
        f"{header}\r\nProc-Type: 4,ENCRYPTED\r\n\r\n{body_line}\r\n{footer}",
        f"{header}\\n{body_line}\\n{footer}",
        f"{header}\n{body_line}\n{body_line}",
    ]
    texts = [f"one {key}\nand another {key} end" for key in private_keys]
    assert set(redacted_texts(spark, tmp_path, texts)) == {
        "one [SECRET]\nand another [SECRET] end"
    }


def test_redacts_all_secrets_in_long_text(spark, tmp_path):
    rng = random.Random(1)
    lengths = rng.choices([1, 7, 3000], [500, 500, 1], k=100_000)
    gaps = ["", *("".join(rng.choices(" \n\r\U0001f511é", k=n)) for n in lengths), ""]
    assert redacted_texts(spark, tmp_path, [DIGEST.join(gaps)]) == [
        "[SECRET]".join(gaps)
    ]


@pytest.mark.parametrize(
    ("kind", "text"),
    [
        ("private_key", "-----BEGIN TEST PRIVATE KEY-----"),
        ("forge_token", "ghp_" + "x" * 36),
        ("chat_token", "xoxb-" + "x" * 20),
        ("url_password", "://nobody:not-real@"),
    ],
)
def test_detects_known_credential_formats(kind, text):
    findings = [
        (rule.kind, span)
        for rule in DEFAULT_RULES
        for span in rule.spans(f"a {text} b")
    ]
    assert findings == [(kind, (2, 2 + len(text)))]
