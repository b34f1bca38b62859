"""Helpers for building small test corpora. All text is synthetic, including malformed lines."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LONG = pa.int64()
TEXT = pa.string()
INSTANT = pa.timestamp("us", "UTC")
STRIPE_TYPE = pa.list_(pa.struct({"w2": TEXT, "n": LONG, "weight": pa.float64()}))
LINE_COLUMNS = {"file_id": LONG, "byte_offset": LONG, "line": TEXT}
ARTICLE = {"title": TEXT, "text": TEXT}
TABLE_COLUMNS = {
    "text_lines": {
        **LINE_COLUMNS,
        "corpus": TEXT,
        "written_at": INSTANT,
        "loaded_at": INSTANT,
    },
    "text_files": {"file_id": LONG, "file_name": TEXT, "body": TEXT},
    "section_lines": {**LINE_COLUMNS, "loaded_at": INSTANT},
    "dump_lines": {
        "shard_id": LONG,
        "line_no": LONG,
        "line": TEXT,
        "loaded_at": INSTANT,
    },
    "articles": {"article_id": LONG, **ARTICLE, "topic": TEXT, "created_at": INSTANT},
    "article_edits": {
        "edit_id": LONG,
        "article_id": LONG,
        "is_removal": pa.bool_(),
        **ARTICLE,
        "edited_at": INSTANT,
        "loaded_at": INSTANT,
    },
    "stripe_batches": {"batch_id": LONG, "w1": TEXT, "stripe": STRIPE_TYPE},
    "term_lookups": {
        "lookup_id": LONG,
        "term": TEXT,
        "asked_at": INSTANT,
        "loaded_at": INSTANT,
    },
    "keyword_lists": {"list_name": TEXT, "pos": pa.int32(), "keyword": TEXT},
    "saved_searches": {"search_id": LONG, "wanted": TEXT, "unwanted": TEXT},
    "documents": {
        "doc_id": LONG,
        "text": TEXT,
        "lang": TEXT,
        "source": TEXT,
        "n_chars": LONG,
    },
}


def at(hours: float) -> datetime:
    """Return the timestamp `hours` after 00:00 UTC on Monday, 4 March 2024."""
    return datetime(2024, 3, 4, tzinfo=UTC) + timedelta(hours=hours)


def header(name: str) -> str:
    return "###" + "-" * 33 + name


def make_dump_line(title: str, text: str) -> str:
    return f"{'x' * 14}{title}</title><text>{text}{'y' * 16}"


def word(number: int) -> str:
    """Encode a number as a unique alphabetic word."""
    return "".join(chr(ord("a") + int(digit)) for digit in f"{number:04d}")


def make_line_rows(lines: list[str | None]) -> list[tuple]:
    return [
        (1, offset, line, "plain", at(0), at(0)) for offset, line in enumerate(lines)
    ]


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write the rows to a Parquet file, filling omitted trailing columns with nulls."""
    records = [dict(zip(TABLE_COLUMNS[table_name], row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(TABLE_COLUMNS[table_name])), path
    )


def write(corpus_dir: Path, **tables: list[tuple]) -> str:
    for table_name, rows in tables.items():
        write_table(corpus_dir / f"{table_name}.parquet", table_name, rows)
    return str(corpus_dir)


def read(corpus_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/{table_name}.parquet").to_pylist()


EDGE_CASE_TABLES = {
    "text_lines": [
        (1, 0, "The cat, the CAT sat.", "verse", at(-0.5), at(0)),
        (1, 0, "The cat, the CAT sat.", "verse", at(-0.5), at(0)),
        (1, 22, "", "verse", at(0), at(1)),
        (1, 23, "cat", "verse", at(0), at(1)),
        (1, 27, "42 -- !!", "verse", None, at(1)),
        (
            1,
            2**33,
            "silver a a a silver SILVER quicksilver b c d e f",
            "verse",
            at(0),
            at(1.001),
        ),
        (2, 0, None, None, at(5), at(-0.001)),
        (2, 5, "Don't x2y caf\u00e9 \u0130x \u212aelvin", None, at(5), at(-0.001)),
        (2, 50, "one\ntwo\r\nthree\u2028four", None, at(23.9), at(24)),
        (2, 90, "\ufeffsilver cat", None, at(24), at(24)),
        (-3, 0, "...", "wordless", at(700), at(700)),
        (10, 0, "loop pool loop pool", "news", at(200), at(200)),
        (10, 30, "alone", "news", at(200), at(200)),
        (11, 0, "years before the epoch", "news", at(-500_000.5), at(-500_000.5)),
        *[(9, 40 * i, "new york city the cat", "news", at(i), at(i)) for i in range(7)],
        *[
            (8, i, f"the {word(i % 50)} silver", "plays", at(170), at(170))
            for i in range(260)
        ],
    ],
    "text_files": [
        (1, "a b/one.txt", "\u00e9 a\r\nb c\rc d\n\nd e"),
        (2, "two.txt", "\ufeffthe cat\nthe cat the\n"),
        (3, "two.txt", "\ufeffthe cat\nthe cat the\n"),
        (4, "mark.txt", "\ufeff"),
        (5, "mark and ending.txt", "\ufeff\r\n"),
        (6, "empty.txt", ""),
        (7, "null.txt", None),
        (9, "_hidden.gz", "\r\r\n\n\r"),
        (10, "ten.txt", "a\u2028b\x85c\x0cd\x0be\x1cf \U0001f41f the\n\ufeffcat\r"),
        (-1, "../minus.txt", "the end"),
    ],
    "section_lines": [
        (1, 0, "red fox", at(0)),
        (1, 10, header("9"), at(50)),
        (1, 50, "red red hen", at(0)),
        (1, 70, "###short red", at(1)),
        (1, 90, None, at(1)),
        (1, 95, " ###" + "-" * 40 + " red", at(1)),
        (1, 2**20, header("10"), at(26)),
        (1, 2**21, "fox red", at(2)),
        (1, 2**40, "far hen", at(2)),
        (1, 2**40 + 9, header(""), at(30)),
        (1, 2**40 + 50, "nameless hen", at(3)),
        (2, 5, "fox before any header", at(4)),
        (2, 30, header(' a,\t"b"\\ \n\U0001f41f '), at(5)),
        (2, 90, "hen", at(4)),
        (2, 100, header("\uffee"), at(6)),
        (2, 150, "hen", at(7)),
        (2, 160, "###" + "\U0001f41f" * 32, at(7)),
        (2, 300, "", at(7)),
        (3, 0, header("9"), at(23.5)),
        (3, 40, "hen red", at(8)),
        (3, 50, header("default"), at(9)),
        (3, 99, "fox", at(9)),
        (4, 0, header("nothing follows"), at(9)),
    ],
    "dump_lines": [
        (1, 1, make_dump_line("Tea", "C++ &amp; Scala"), at(0)),
        (1, 2, make_dump_line("Java", "Java, java JavaScript Scala"), at(1)),
        (1, 3, make_dump_line("", ""), at(2)),
        (1, 4, make_dump_line("Two", "Java </title><text> Java"), at(3)),
        (1, 5, make_dump_line("Cut", "")[:-1], at(4)),
        (1, 6, make_dump_line("", "Perl")[1:], at(5)),
        (1, 7, "no separator Java here", at(6)),
        (1, 8, None, at(7)),
        (1, 9, "", at(8)),
        (2, 1, "\ufeff" + make_dump_line("", "Ruby")[1:], at(9)),
        (2, 2, make_dump_line("Tea", "C++ &amp; Scala"), at(9)),
        (
            2,
            3,
            "\U0001f41f" * 14 + "T</title><text>PHP\nCSS C#" + "\U0001f41f" * 16,
            at(10),
        ),
    ],
    "articles": [
        (1, "Java", "Java and  Scala and C++ Tea Java", "code", at(-72)),
        (
            2,
            "Tea",
            "Java, (java) JavaScript\tJava\nJava\u00a0x tea leaf Tea",
            "food",
            at(-72.01),
        ),
        (3, "Tea", "Visual  Basic Scala Java a a a silver", "code", at(0)),
        (4, None, "Java Tea x.NET c++11 .* \u212aotlin", None, None),
        (5, "", None, "food", at(0)),
        (6, "Two words", "", None, at(0)),
        (7, "Lone", "42 ?!", "code", at(0)),
        (
            8,
            "Copy",
            "the cat sat\r\nthe cat\rnew york city (.net) leaf",
            "food",
            at(900),
        ),
        (9, "Copy", "the cat sat\r\nthe cat\rnew york city (.net) leaf", None, at(900)),
        (
            10,
            "Scala",
            "Two words visual basic Copy silver silver Java",
            "rare",
            at(900),
        ),
    ],
    "article_edits": [
        (5, 1, False, "Java", "newer Scala", at(2), at(2)),
        (5, 1, False, "Java", "newer Scala", at(2), at(2)),
        (9, 1, False, "Java", "older Java", at(1), at(90)),
        (2, 3, True, None, "Java in a removal", at(5), at(5)),
        (3, 3, False, "Tea", "too old to bring Java back", at(4), at(50)),
        (11, 4, False, None, "wins the tie C++", at(7), at(8)),
        (10, 4, True, None, None, at(7), at(60)),
        (12, 77, True, None, None, at(7), at(9)),
        (13, 78, True, None, None, at(7), at(10)),
        (14, 78, False, "New", "Java silver", at(8), at(80)),
        (15, 10, False, "Scala", None, at(8), at(40)),
    ],
    "stripe_batches": [
        (
            1,
            "a",
            [("b", 2**31, 0.5), ("b", 2**31, 0.25), ("B", 0, 0.0), ("", None, None)],
        ),
        (
            1,
            "a",
            [("c", 1, float("nan")), ("c", -1, float("inf")), ("d", 1, -1.0), None],
        ),
        (2, "a", [("\U0001f41f", 1, 1.0), ("\uffee", 1, 2.0)]),
        (2, "a", [("\U0001f41f", 1, 1.0), ("\uffee", 1, 2.0)]),
        (2, "null", None),
        (2, "empty", []),
        (2, "", [(None, 3, 3.0)]),
    ],
    "term_lookups": [
        (number, term, at(number), at(number))
        for number, term in [
            *enumerate(
                ["silver", "silver", "Silver", "silver ", "sil", "slver", "silevr", "a"]
            ),
            *enumerate(
                ["c\U0001f41ft", "aa", "c%", "", None, "q", "cat", "ca", "aaaz"], 20
            ),
            (0, "silver"),
        ]
    ],
    "keyword_lists": [
        (name, pos, keyword)
        for name, keywords in {
            "languages": [
                "Scala",
                "Java",
                "C++",
                ".NET",
                "Visual Basic",
                "Java",
                "Kotlin",
                "?",
            ],
            "odd": ["", None, " ", "Java ", "Java", ".*", "a a", "Java,", "and"],
            "void": [None],
        }.items()
        for pos, keyword in enumerate(keywords, 1)
    ],
    "saved_searches": [
        (1, "the CAT", None),
        (2, "the cat", "sat"),
        (3, "a a", ""),
        (4, "silver", "silver"),
        (5, None, "cat"),
        (6, "42", None),
        (7, "java, unknown", None),
        (8, "Silver java silver", "basic leaf"),
        (9, "the CAT", None),
        (10, "silver", None),
        (11, "aaab york", None),
    ],
    "documents": [
        (9, "The the\r\nof, the | C++\n", "en"),
        (10, "The the\r\nof, the | C++\n", "en"),
        (2**40, "der in\rde\n\n", None),
        (-1, "in the\x85", None),
        (3, "", "de"),
        (4, None, "de"),
        (5, "\n", "EN"),
    ],
}
