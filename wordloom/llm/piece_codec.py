"""Encode documents as SentencePiece ids and decode them back to text.

Texts are split into words at boundaries that no piece spans, and the lattice segments each distinct
word once. The ids are then mapped back to the texts without exploding to one row per token:

- A bounded number of the most frequent words are broadcast with their ids.
- Documents are compressed into batches ("packs") and shuffled once, which moves fewer bytes than
  the stored corpus. Each pack then emits lookup requests for its rare words and is joined with the
  results. Common words, the only skewed keys, are never part of a join.
"""

import base64
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from wordloom.errors import require_positive
from wordloom.llm.frames import (
    PASSTHROUGH_COLUMN,
    limit_arrow_batch_size,
    nest_columns,
    unnest_columns,
)
from wordloom.llm.long_words import segment_long_words
from wordloom.llm.piece_lattice import MAX_WORD_LENGTH, Lattice
from wordloom.llm.piece_model import SPACE_MARKER, PieceModel
from wordloom.plans.joins import lookup_join
from wordloom.plans.lineage import materialize
from wordloom.plans.sizing import repartition_by_keys

# Number of batches over which a task pre-aggregates word counts before the shuffle.
BATCHES_PER_COUNT = 8
# A rare word is segmented once per group of this many tasks, bounding its list of requesting packs.
TASKS_PER_REGION = 1024
REQUEST_SCHEMA = "pack bigint, word string"
DICTIONARY_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})


def encode(
    documents: DataFrame, model: PieceModel, common_words: int = 500_000
) -> DataFrame:
    """Add a `token_ids` column matching the sentencepiece library's encoding of each full `text`.

    All rows are preserved, and empty input gives empty output. Empty text yields an empty array and
    null text yields null. All ids come from the lattice, regardless of word length. At most
    `common_words` words are broadcast; this limit does not affect the result. The input may have
    any partitioning and is read twice. If its texts change between reads, a long word may be
    missing from the lookup, which fails the job.
    """
    require_positive("common_words", common_words)
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    lattice = Lattice(spark, model)
    tokenizer = _BatchTokenizer(model.breaks().ravel(), model.adds_blank)
    word_counts = _count_words(documents, tokenizer)
    is_long = F.octet_length("word") > MAX_WORD_LENGTH
    common_table = lattice.segment(
        _most_frequent_words(word_counts.filter(~is_long), common_words)
    ).toArrow()
    common_broadcast = spark.sparkContext.broadcast(
        _compress(common_table.cast(DICTIONARY_SCHEMA))
    )

    def request_rare_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        known_words = _decompress(common_broadcast.value)["word"]
        for pack_id, words in _words_by_pack(batches, tokenizer):
            rare_words = _exclude_known(words.filter(_is_short(words)), known_words)
            yield pa.record_batch(
                {"pack": np.full(len(rare_words), pack_id), "word": rare_words}
            )

    def request_long_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pack_id, words in _words_by_pack(batches, tokenizer):
            long_words = words.filter(pc.invert(_is_short(words)))
            yield pa.record_batch(
                {"pack": np.full(len(long_words), pack_id), "word": long_words}
            )

    def encode_packs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_dictionary = _decompress(common_broadcast.value)
        for batch in batches:
            for compressed_rows, responses in zip(batch["rows"], batch["answers"]):
                rows = _decompress(compressed_rows.as_buffer())[
                    PASSTHROUGH_COLUMN
                ].combine_chunks()
                rare_dictionary = pa.Table.from_struct_array(responses.values).cast(
                    DICTIONARY_SCHEMA
                )
                ids = tokenizer.spell(
                    rows.field("text"),
                    pa.concat_tables([common_dictionary, rare_dictionary]),
                )
                yield pa.record_batch({PASSTHROUGH_COLUMN: rows, "token_ids": ids})

    # Sort so that task retries build identical packs. Adjacent duplicates also compress well.
    other_columns = (
        F.col(PASSTHROUGH_COLUMN).withField("text", F.lit("")).cast("string")
    )
    rows = nest_columns(documents, order=F.xxhash64("text")).withColumn(
        "tie", F.xxhash64(other_columns)
    )
    rows = rows.sortWithinPartitions("order", "tie").select(PASSTHROUGH_COLUMN)
    # The request and encoding stages reuse this shuffle, so they see the same packs.
    packs = repartition_by_keys(
        rows.mapInArrow(_compress_batches, "pack bigint, rows binary"), "pack"
    )
    requests = packs.mapInArrow(request_rare_words, REQUEST_SCHEMA)
    requests = requests.withColumn(
        "region", F.floor(F.spark_partition_id() / TASKS_PER_REGION)
    )
    responses = lattice.segment(requests, ["region"], packs=F.collect_set("pack"))
    responses = responses.select(F.explode_outer("packs").alias("pack"), "word", "ids")
    if not word_counts.filter(is_long).isEmpty():
        long_word_ids = segment_long_words(word_counts.filter(is_long), lattice)
        requests = packs.mapInArrow(request_long_words, REQUEST_SCHEMA)
        responses = responses.unionByName(
            lookup_join(requests, long_word_ids, ["word"], load="n").drop("n")
        )
    responses = responses.groupBy("pack").agg(
        F.collect_list(F.struct("word", "ids")).alias("answers")
    )
    packs = packs.join(responses.hint("merge"), "pack", "left")
    packs = packs.withColumn("answers", F.coalesce("answers", F.array()))
    schema = rows.withColumn(
        "token_ids", F.lit(None).cast(ArrayType(IntegerType()))
    ).schema
    return unnest_columns(
        packs.mapInArrow(encode_packs, schema), token_ids=F.col("token_ids")
    )


def decode(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text entirely in the JVM. Null input yields null.

    This inverts `encode`, except that U+2581, which the model treats as a space, decodes to a
    space. Control ids, null ids and out-of-range ids are skipped. Invalid UTF-8 bytes are replaced
    with U+FFFD.
    """
    surfaces_json = json.dumps(
        [base64.b64encode(surface).decode() for surface in model.surfaces]
    )
    surfaces = F.from_json(F.lit(surfaces_json), "array<binary>").cast("array<string>")
    text = F.make_valid_utf8(
        F.array_join(F.transform(token_ids, lambda i: F.get(surfaces, i)), "")
    )
    return F.regexp_replace(text, r"\A ", "") if model.adds_blank else text


@dataclass(frozen=True)
class _BatchTokenizer:
    """Splits batches of texts into words and concatenates the words' token ids."""

    breaks: np.ndarray
    adds_blank: bool

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into words, which are contiguous slices covering one shared buffer."""
        texts = pc.replace_substring(
            texts.cast(pa.string()).fill_null(""), SPACE_MARKER, " "
        )
        if self.adds_blank:
            prefixes = pc.if_else(pc.equal(texts, ""), "", " ")
            texts = pc.binary_join_element_wise(prefixes, texts, "")
        text_offsets = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
        buffer = texts.buffers()[2] or pa.py_buffer(b"")
        data = np.frombuffer(buffer, np.uint8, text_offsets[-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.breaks[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), buffer
        )
        return pa.ListArray.from_arrays(
            word_offsets.searchsorted(text_offsets.astype(np.int32)), words
        )

    def spell(self, texts: pa.Array, dictionary: pa.Table) -> pa.ListArray:
        """Return the token ids of each text, using a (word, ids) lookup table."""
        words_per_text = self.split(texts)
        words = words_per_text.values.dictionary_encode()
        dictionary = dictionary.filter(pc.is_in(dictionary["word"], words.dictionary))
        if len(missing := _exclude_known(words.dictionary, dictionary["word"])):
            raise LookupError(f"the lattice has not seen {missing[0].as_py()[:80]!r}")
        row_indices = pc.index_in(words.dictionary, dictionary["word"]).take(
            words.indices
        )
        ids_per_word = dictionary["ids"].combine_chunks().take(row_indices)
        offsets = ids_per_word.offsets.take(words_per_text.offsets)
        return pa.ListArray.from_arrays(
            offsets, ids_per_word.values, mask=texts.is_null()
        )


def _count_words(documents: DataFrame, tokenizer: _BatchTokenizer) -> DataFrame:
    """Return (word, n): exact counts for long words, approximate counts for repeated short ones."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, BATCHES_PER_COUNT):
            chunks = [tokenizer.split(batch["text"]).values for batch in batch_group]
            words, counts = pa.chunked_array(chunks).value_counts().flatten()
            # A short word seen only once in this much text is not worth shuffling as a broadcast
            # candidate.
            is_rare = pc.and_(pc.equal(counts, 1), _is_short(words))
            yield pa.record_batch({"word": words, "n": counts}).filter(
                pc.invert(is_rare)
            )

    partial_counts = documents.select("text").mapInArrow(
        count_partition, "word string, n bigint"
    )
    return materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))


def _most_frequent_words(word_counts: DataFrame, limit: int) -> DataFrame:
    """Return the words in the highest frequency buckets, up to a total of `limit` words."""
    bucket = F.floor(4 * F.log2("n"))
    # Buckets are logarithmic, so this collects at most 256 rows.
    histogram = sorted(word_counts.groupBy(bucket).count().collect(), reverse=True)
    within_limit = np.cumsum([n_words for _, n_words in histogram]) <= limit
    return word_counts.filter(
        bucket.isin([row[0] for row in histogram[: within_limit.sum()]])
    ).select("word")


def _compress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each batch into a pack identified by a hash of its texts.

    The hash is salted with the partition id and batch index so that duplicates do not cause skew.
    """
    for batch_index, batch in enumerate(batches):
        hasher = xxhash.xxh3_64(
            f"{TaskContext.get().partitionId()} {batch_index} ".encode()
        )
        for text in batch[PASSTHROUGH_COLUMN].field("text").drop_null():
            hasher.update(text.as_buffer())
        compressed_rows = _compress(pa.table(batch))
        yield pa.record_batch(
            {"pack": [hasher.intdigest() >> 1], "rows": [compressed_rows]}
        )


def _words_by_pack(
    batches: Iterable[pa.RecordBatch], tokenizer: _BatchTokenizer
) -> Iterator[tuple[int, pa.Array]]:
    for batch in batches:
        for pack_id, compressed_rows in zip(batch["pack"], batch["rows"]):
            rows = _decompress(compressed_rows.as_buffer())[
                PASSTHROUGH_COLUMN
            ].combine_chunks()
            yield pack_id.as_py(), tokenizer.split(rows.field("text")).values.unique()


def _is_short(words: pa.Array) -> pa.BooleanArray:
    return pc.less_equal(pc.binary_length(words), MAX_WORD_LENGTH)


def _exclude_known(distinct_words: pa.Array, known_words: pa.ChunkedArray) -> pa.Array:
    is_unknown = np.ones(len(distinct_words), bool)
    is_unknown[pc.index_in(known_words, distinct_words).drop_null().to_numpy()] = False
    return distinct_words.filter(is_unknown)


def _compress(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _decompress(data: bytes | pa.Buffer) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()
