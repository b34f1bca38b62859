"""Match multiple phrases against token sequences in a single pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.plans.joins import LookupTable

# Number of hash buckets for first tokens. Bounds the size of the broadcast phrase-length table.
FIRST_TOKEN_BUCKETS = 2**18


def find_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return one row for each occurrence of the `phrase` array in the `tokens` array.

    Rows contain the remaining columns of both inputs, a 1-based `pos`, and the tokens immediately
    `before` and `after` the match. Matches may overlap, and an empty phrase never matches.

    The join key is the phrase's first token and the remaining tokens are compared within each row,
    so the cost does not grow with the number of phrases whose first token does not match.
    """
    phrase = F.col("phrase")
    tokens = F.col("tokens")
    token_index = F.col("_place")
    phrase_lookup = LookupTable(
        phrases.filter(F.size(phrase) > 0).withColumn("_first", phrase[0]), ["_first"]
    )
    bucket = F.pmod(F.hash("_first"), F.lit(FIRST_TOKEN_BUCKETS)).alias("_bucket")
    max_lengths = phrase_lookup.table.groupBy(bucket).agg(
        F.max(F.size(phrase)).alias("_longest")
    )
    passthrough_cols = [name for name in texts.columns if name != "tokens"]
    candidates = texts.select("*", F.posexplode_outer(tokens).alias("_place", "_first"))
    # Keep only tokens that may start a phrase, and carry no more lookahead tokens than needed.
    candidates = candidates.select("*", bucket).join(
        F.broadcast(max_lengths), "_bucket"
    )
    candidates = candidates.select(
        *passthrough_cols,
        "_first",
        (token_index + 1).alias("pos"),
        F.get(tokens, token_index - 1).alias("before"),
        F.slice(tokens, token_index + 1, F.col("_longest") + 1).alias("_ahead"),
    )
    return (
        phrase_lookup.onto(candidates)
        .filter(F.slice("_ahead", 1, F.size(phrase)) == phrase)
        .withColumn("after", F.get("_ahead", F.size(phrase)))
        .drop("_first", "_ahead", "phrase")
    )
