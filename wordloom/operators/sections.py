"""Parse multi-document files, where each document starts with a header line containing its name."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.errors import MalformedInputError
from wordloom.plans.carry import forward_fill


@dataclass(frozen=True)
class HeaderFormat:
    """Header layout: the line starts with `prefix`, and the name runs from offset `name_start` on."""

    prefix: str = "###"
    name_start: int = 36
    default_name: str = "default"

    def __post_init__(self):
        if not self.prefix or self.name_start < len(self.prefix):
            raise ValueError(
                "a header needs a prefix, and its name must start after the prefix"
            )

    def is_marked(self) -> Column:
        """Check whether `line` has the header prefix. Such lines are never content, even if truncated."""
        return F.coalesce(F.col("line").startswith(self.prefix), F.lit(False))

    def is_short(self) -> Column:
        """Check whether `line` has the header prefix but is shorter than `name_start`."""
        return F.col("line").startswith(self.prefix) & (
            F.length("line") < self.name_start
        )

    def name(self) -> Column:
        """Extract the untrimmed document name from `line`, or null if it is not a valid header."""
        name = F.substr("line", F.lit(self.name_start + 1))
        return F.when(self.is_marked() & ~self.is_short(), name)


STANDARD_HEADERS = HeaderFormat()


def assign_sections(
    lines: DataFrame, header_format: HeaderFormat = STANDARD_HEADERS
) -> DataFrame:
    """Drop header lines and forward-fill `doc_name` onto the remaining lines.

    Each line takes the name from the last preceding header with the same `file_id`, ordered by
    `byte_offset`, at any distance. No task has to process an entire file or section.
    """
    with_header = lines.withColumn("header", header_format.name())
    filled = forward_fill(with_header, "file_id", "byte_offset", {"doc_name": "header"})
    doc_name = F.coalesce("doc_name", F.lit(header_format.default_name))
    return filled.filter(~header_format.is_marked()).select(
        *lines.columns, doc_name.alias("doc_name")
    )


def find_truncated_headers(
    lines: DataFrame,
    header_format: HeaderFormat = STANDARD_HEADERS,
    strict: bool = False,
) -> DataFrame:
    """Return the lines to quarantine: those with the header prefix that are too short to be headers.

    If `strict` is set, raise MalformedInputError when any are found.
    """
    truncated = lines.filter(header_format.is_short())
    if strict and (example := truncated.first()):
        raise MalformedInputError(
            f"a header is too short to hold a name: {example.asDict()}"
        )
    return truncated
