"""Tokenization expressions that split text into lines, words and space-delimited tokens."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordloom.functions.arrays import summarise_runs

WORD_PATTERN = "[a-z]+"
LINE_ENDING_PATTERN = r"\r\n|\r|\n"


def words(text: Column | str) -> Column:
    """Tokenize lowercased text into maximal runs of a-z, returning an empty array if none exist.

    The result is never null. Any other character is a delimiter, so "Don't x2y" gives
    don, t, x, y.
    """
    return F.regexp_extract_all(
        lower_case(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def lower_case(text: Column | str) -> Column:
    """Apply full Unicode lowercasing. Unlike plain `lower`, this ignores the JVM locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def pieces(text: Column | str) -> Column:
    """Split text on spaces (U+0020) into non-empty tokens, preserving case and punctuation."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), " "), "")


def lines_of(text: Column | str) -> Column:
    """Split text into lines on CRLF, CR or LF. A trailing line ending adds no empty line."""
    non_empty = F.nullif(text, F.lit(""))
    ending_length = (
        F.when(non_empty.endswith("\r\n"), 2)
        .when(non_empty.endswith("\n") | non_empty.endswith("\r"), 1)
        .otherwise(0)
    )
    body = F.substring(non_empty, 1, F.length(non_empty) - ending_length)
    return F.coalesce(F.split(body, LINE_ENDING_PATTERN), F.array())


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def group_repeated_words(tokens: Column | str) -> Column:
    """Concatenate the occurrences of each distinct word in an array, e.g. ["a a ", "b "].

    This is about twice as fast as `arrays.tally`, whose lambdas do not get Spark codegen.
    """
    sorted_text = F.concat(F.concat_ws(" ", F.sort_array(tokens)), F.lit(" "))
    return F.regexp_extract_all(sorted_text, F.lit(r"([a-z]++ )\1*+"), 0)


def term_positions(text: Column | str) -> Column:
    """Return an array of (term, tf, positions) structs, with 1-based word positions."""
    occurrences = F.transform(
        words(text),
        lambda word, i: F.struct(word.alias("term"), (i + 1).alias("position")),
    )
    return summarise_runs(
        F.sort_array(occurrences),
        lambda items, start, length: F.struct(
            items[start]["term"].alias("term"),
            length.cast("long").alias("tf"),
            F.slice(items, start + 1, length)["position"].alias("positions"),
        ),
        key=lambda item: item["term"],
    )


def mentions(text: Column | str, keyword: str) -> Column:
    """Check whether a space-delimited token equals `keyword`. Keywords with spaces never match."""
    if not keyword:
        raise ValueError("the keyword must not be empty")
    # The cheap substring check short-circuits the split for most rows.
    return F.contains(text, F.lit(keyword)) & F.array_contains(pieces(text), keyword)
