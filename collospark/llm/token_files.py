"""Token-id files: byte planes of fixed-size id blocks, compressed, with a chunk index.

A token file set is a Parquet folder.  Each row is a chunk of whole documents
in document order.  Its ids are cut into blocks of ``BLOCK_IDS``; a block's
ids are transposed into four byte planes (all lowest bytes, then all second
bytes, and so on) and each plane is compressed with zstandard.  The high
planes of a vocabulary are nearly constant and almost vanish.  The other
columns are the chunk's index: where it starts in its shard, how many ids it
holds, and each document's id and length.  Readers that need only the index
never touch the planes, and chunks are read independently of each other.

Spark commits the files, so tasks that are repeated after a lost executor
leave no partial or double output.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from collospark.llm.word_tokens import WordIds, read_tokenizer
from collospark.llm.workers import kept

BLOCK_IDS = 1 << 16
# A chunk is closed once it holds this many ids; a longer document is one chunk.
CHUNK_IDS = 1 << 18

CHUNK_SCHEMA = ("shard int, first_id bigint, n_ids bigint, doc_ids array<bigint>, "
                "doc_lengths array<bigint>, planes array<binary>")


def pack(ids: bytes) -> list[bytes]:
    """Compressed byte planes, four per block, of little-endian unsigned 32-bit ids."""
    compress = zstandard.ZstdCompressor(level=1).compress
    step = 4 * BLOCK_IDS
    return [compress(plane.tobytes()) for start in range(0, len(ids), step)
            for plane in np.frombuffer(ids[start:start + step], np.uint8).reshape(-1, 4).T]


def unpack(planes: list[bytes]) -> bytes:
    """The ids packed by :func:`pack`."""
    expand = zstandard.ZstdDecompressor().decompress
    blocks = []
    for start in range(0, len(planes), 4):
        block = [np.frombuffer(expand(p), np.uint8) for p in planes[start:start + 4]]
        blocks.append(np.stack(block, axis=1).tobytes())
    return b"".join(blocks)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None) -> None:
    """Encode every whole text and write the ids in ascending doc_id order to the new folder ``path``.

    ``end_id`` is appended to each document unless None.  Null texts are
    empty documents; documents without an id come first, and documents that
    share an id are ordered by their text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
    schema = pa.schema([("shard", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())),
                        ("planes", pa.list_(pa.binary()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = kept(("word ids", hash(shared.value)), lambda: WordIds(shared.value))
        shard, first = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        texts: list[bytes] = []
        held = 0

        def chunk() -> pa.RecordBatch:
            row = {"shard": shard, "first_id": first, "n_ids": held, "doc_ids": doc_ids,
                   "doc_lengths": [len(t) // 4 for t in texts], "planes": pack(b"".join(texts))}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = words.encode(text.as_py()) + end
                doc_ids.append(doc_id.as_py())
                texts.append(ids)
                held += len(ids) // 4
                if held >= CHUNK_IDS:
                    yield chunk()
                    first, held, doc_ids, texts = first + held, 0, [], []
        if doc_ids:
            yield chunk()

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, CHUNK_SCHEMA)
     .write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file set: doc_id, start and ids.

    ``start`` counts the ids of all documents before this one; ``ids`` holds
    the document's ids as little-endian unsigned 32-bit integers.  Shard
    totals, one small row per written shard, come from the chunk index alone.
    """
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (chunks.groupBy("shard").agg(F.sum("n_ids").alias("total"))
              .select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                at = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                lengths = np.array(at["doc_lengths"], np.int64)
                ends = np.cumsum(lengths)
                ids = unpack(at["planes"])
                yield pa.RecordBatch.from_arrays([
                    pa.array(at["doc_ids"], pa.int64()),
                    pa.array(at["start"] + ends - lengths, pa.int64()),
                    pa.array([ids[4 * (e - n):4 * e] for e, n in zip(ends, lengths)], pa.binary()),
                ], ["doc_id", "start", "ids"])

    return (chunks.join(F.broadcast(shards), "shard")
            .select("doc_ids", "doc_lengths", "planes", (F.col("shard_start") + F.col("first_id")).alias("start"))
            .mapInArrow(decode, "doc_id bigint, start bigint, ids binary"))
