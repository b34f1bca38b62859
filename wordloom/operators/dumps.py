"""Parse article dumps with one article per line: prefix, title, separator, text, suffix."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEPARATOR = "</title><text>"
OK = "ok"
NO_SEPARATOR = "no_separator"
TOO_SHORT = "too_short"


@dataclass(frozen=True)
class Envelope:
    """Character widths of the prefix before an article's title and the suffix after its text."""

    opening: int = 14
    closing: int = 16

    def __post_init__(self):
        if self.opening < 0 or self.closing < 0:
            raise ValueError("the widths of an envelope cannot be negative")


STANDARD_ENVELOPE = Envelope()


def parse_dump_lines(
    lines: DataFrame, envelope: Envelope = STANDARD_ENVELOPE
) -> DataFrame:
    """Add `status` and, where it is "ok", the article's `title` and `text`.

    Parsing is purely positional: the line is split at its first separator, the envelope content
    is not validated, and nothing is trimmed or decoded.
    """
    chars_before = F.col("_cut") - 1
    chars_after = F.length("line") - chars_before - len(SEPARATOR)
    status = (
        F.when(chars_before < 0, NO_SEPARATOR)
        .when(
            (chars_before < envelope.opening) | (chars_after < envelope.closing),
            TOO_SHORT,
        )
        .otherwise(OK)
    )
    is_ok = F.col("status") == OK
    title = F.substring("line", envelope.opening + 1, chars_before - envelope.opening)
    text = F.substring(
        "line", F.col("_cut") + len(SEPARATOR), chars_after - envelope.closing
    )
    return (
        lines.withColumn("_cut", F.zeroifnull(F.instr("line", SEPARATOR)))
        .withColumn("status", status)
        .withColumns({"title": F.when(is_ok, title), "text": F.when(is_ok, text)})
        .drop("_cut")
    )
