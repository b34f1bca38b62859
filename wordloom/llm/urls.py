"""Column expressions for parsing URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordloom.functions.text import ascii_lower
from wordloom.llm.frames import null_to_empty

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def extract_host(url: Column | str) -> Column:
    """Extract the host between the first "://" and the next "/", "?", "#" or end, lowercasing A-Z.

    Returns an empty string if the URL is null or has no "://".
    """
    return ascii_lower(F.regexp_extract(null_to_empty(url), HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path after the host, up to "?", "#" or the end; empty if there is no "://"."""
    return F.regexp_extract(null_to_empty(url), HOST_AND_PATH_PATTERN, 2)


def normalize_host(host: Column | str) -> Column:
    """Strip user info, port and trailing dots from a host, as they do not distinguish sites."""
    return F.rtrim(F.regexp_replace(host, r"(?s)^.*@|:\d*+\z", ""), F.lit("."))
