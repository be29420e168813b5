"""Token sequences written in training order.

Documents are tokenised and packed into sequences of equal length.  A keyed
Feistel permutation over all sequence numbers gives each one its slot in the
training order; numbers that fall outside the range are permuted again until
they fall inside.  So the order is random, known from the key alone, and needs
no sort keys.  Each shard file holds a fixed range of slots in records of equal
width, so training reads it from front to back and resumes at any slot by its
byte offset.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.byte_text import mix

#: Largest size of a shard file, unless a caller names the sequences of a shard.
SHARD_BYTES = 1 << 30
#: Compression of stored and of shuffled tokens: higher levels take much longer and save little.
STORED_LEVEL, SHUFFLED_LEVEL = 9, 6
#: How the texts of byte-level vocabularies are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks of a ``.tiktoken`` vocabulary file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode(tokenizer: tiktoken.Encoding, text: str) -> np.ndarray:
    """Tokens of a text; one with white space too long for the splitting pattern is encoded in halves."""
    try:
        return tokenizer.encode_to_numpy(text)
    except ValueError:
        middle = len(text) // 2
        return np.concatenate([encode(tokenizer, text[:middle]), encode(tokenizer, text[middle:])])


def permute(numbers: np.ndarray, n: int, key: int, rounds: int = 6) -> np.ndarray:
    """Where each number below ``n`` lands in the keyed permutation of all numbers below ``n``."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, rounds + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ np.uint64(key))
    out, left = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(left):
        a, b = out[left] >> half, out[left] & mask
        for k in keys:
            a, b = b, a ^ (mix(b ^ k) & mask)
        out[left] = a << half | b
        left = left[out[left] >= n]
    return out.astype(np.int64)


def token_type(ranks: dict[bytes, int]) -> np.dtype:
    """The smallest little-endian integers that hold all token ids and the end."""
    return np.dtype("<u2" if max(ranks.values()) + 1 < 1 << 16 else "<u4")


def pack_sequences(documents: DataFrame, key: str, text: str, ranks: dict[bytes, int], length: int) -> DataFrame:
    """``(block, number, tokens, documents)``: full sequences of ``length`` tokens, as little-endian integers.

    Every text ends with the first id that the vocabulary leaves free.  Each
    task packs its documents in order and fills its last sequence with that id.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(ranks)
    end = max(ranks.values()) + 1
    kind = token_type(ranks)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=vocabulary.value, special_tokens={})
        block, number = TaskContext.get().partitionId(), 0
        waiting, owners, size = [], [], 0

        def full(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal waiting, owners, size, number
            tokens = np.concatenate(waiting)
            ends = np.cumsum([len(w) for w in waiting])
            if last:
                tokens = np.append(tokens, np.full(-len(tokens) % length, end, kind))
            n = len(tokens) // length
            first = np.searchsorted(ends, np.arange(n) * length, "right")
            final = np.searchsorted(ends, np.minimum(np.arange(1, n + 1) * length, ends[-1]), "left")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(n, block, np.int32)),
                    pa.array(np.arange(number, number + n)),
                    pa.array([row.tobytes() for row in tokens[: n * length].reshape(n, length)], pa.binary()),
                    pa.array([owners[a : b + 1] for a, b in zip(first.tolist(), final.tolist(), strict=True)], pa.list_(pa.int64())),
                ],
                names=["block", "number", "tokens", "documents"],
            )
            rest = tokens[n * length :]
            waiting, owners, size, number = ([rest], owners[-1:], len(rest), number + n) if len(rest) else ([], [], 0, number + n)

        for batch in batches:
            for owner, value in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist(), strict=True):
                waiting.append(np.append(encode(tokenizer, value or ""), end).astype(kind))
                owners.append(owner)
                size += len(waiting[-1])
                if size >= length << 8:
                    yield from full(last=False)
        if waiting:
            yield from full(last=True)

    rows = documents.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(pack, "block int, number bigint, tokens binary, documents array<bigint>")


def write_training_order(
    documents: DataFrame, key: str, text: str, ranks: dict[bytes, int], folder: str, length: int = 2048, shard_sequences: int | None = None, seed: int = 1
) -> DataFrame:
    """Write all documents as shards of token sequences in training order and return the index.

    ``folder`` must be new and shared.  File ``i`` of ``folder/shards``
    (``part-0000i-...``) holds the slots from ``i * shard_sequences`` on; a
    record is a sequence's tokens and one newline byte.  One task writes each
    file.  Left out, ``shard_sequences`` gives as many files as the session has
    shuffle partitions, and more where a file would exceed ``SHARD_BYTES``.

    The index has, for each slot, its ``shard``, the byte ``offset`` in it, the
    ``crc32`` of the tokens and the ``documents`` they come from.

    * A null or empty text is written as its end alone; repeated rows are written repeatedly.
    * A text with hundreds of thousands of white-space characters in a row is encoded in parts, which decode to the same text.
    * An empty table gives an empty index.
    """
    spark = documents.sparkSession
    sequences = pack_sequences(documents, key, text, ranks, length).write.option("compression", "zstd")
    sequences.option("parquet.compression.codec.zstd.level", STORED_LEVEL).parquet(f"{folder}/sequences")
    packed = spark.read.parquet(f"{folder}/sequences")
    blocks = packed.groupBy("block").agg(F.count("*").alias("n"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    total = packed.count()

    width = length * token_type(ranks).itemsize

    def place(batches: Iterator[pa.RecordBatch], compressed: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, tokens = permute(batch.column("sequence").to_numpy(), total, seed), batch.column("tokens")
            if compressed:
                codec = pa.Codec("zstd", compression_level=SHUFFLED_LEVEL)
                tokens = pa.array([codec.compress(record, asbytes=True) for record in tokens.to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(slots), tokens, batch.column("documents")], names=["slot", "tokens", "documents"])

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [pa.decompress(record, width, "zstd", asbytes=True) for record in batch.column("tokens").to_pylist()]
            yield batch.set_column(2, "tokens", pa.array(records, pa.binary()))

    numbered = packed.join(F.broadcast(offsets), "block").select((F.col("earlier") + F.col("number")).alias("sequence"), "tokens", "documents")

    if shard_sequences is None:
        shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total * (width + 1) // SHARD_BYTES))
        shard_sequences = max(1, -(-total // shards))

    def placed(compressed: bool) -> DataFrame:
        rows = numbered.mapInArrow(lambda batches: place(batches, compressed), "slot bigint, tokens binary, documents array<bigint>")
        return rows.withColumn("shard", F.expr(f"CAST(slot DIV {shard_sequences} AS INT)"))

    # Records cross the network and are sorted compressed.
    records = placed(compressed=True).select("shard", "slot", "tokens").repartitionById(max(1, -(-total // shard_sequences)), "shard")
    records.sortWithinPartitions("slot").mapInArrow(expand, records.schema).select(F.col("tokens").cast("string")).write.option(
        "lineSep", "\n"
    ).option("compression", "none").text(f"{folder}/shards")
    record = F.octet_length("tokens") + 1
    return placed(compressed=False).select("slot", "shard", ((F.col("slot") % shard_sequences) * record).alias("offset"), F.crc32("tokens").alias("crc32"), "documents")
