"""Token ids of documents in compressed files, and reading them back."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessellate.llm import range_coder

SEGMENT_IDS = 3_000_000
KNOWN_WORDS = 400_000
SEGMENT = "shard int, segment int, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, blocks array<binary>"
DECODED = "shard int, segment int, doc_id bigint, first bigint, ids array<int>"
CHECKSUMS = "shard int, segment int, doc_id bigint, first bigint, n_ids bigint, ids_crc32 bigint"


class WordTokenizer:
    """Encodes texts with a tokenizer that never joins anything across white space.

    Each distinct word between ASCII white space is encoded once and then looked up.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.empty(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and how many each text has."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = pc.dictionary_encode(words.flatten())
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        new = [w for w in distinct if w not in self.known]
        if new:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.ids = np.concatenate([self.ids, *map(np.int32, found)] if len(found) < 2 else [self.ids, np.fromiter((i for e in found for i in e), np.int32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(e) for e in found])])
        at = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        starts, sizes = self.ends[at], self.ends[at + 1] - self.ends[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)]
        offsets = words.offsets.to_numpy()
        return ids, np.diff(ends[offsets - offsets[0]])


def _segments(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    shard, segment = TaskContext.get().partitionId(), 0
    schema = pa.schema([("shard", pa.int32()), ("segment", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("blocks", pa.list_(pa.binary()))])
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; threads of its own only cost time
    encoder = WordTokenizer(tokenizer)
    docs, lengths, parts, size = [], [], [], 0

    def full() -> pa.RecordBatch:
        ids = np.concatenate(parts)
        row = {"shard": shard, "segment": segment, "n_ids": len(ids), "doc_ids": np.concatenate(docs), "lengths": np.concatenate(lengths), "blocks": range_coder.encode(ids)}
        return pa.RecordBatch.from_pylist([row], schema)

    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            rows = batch.slice(start, 1000)
            ids, counts = encoder.encode(rows.column("text"))
            ids = np.insert(ids, np.cumsum(counts), end_id)
            docs.append(rows.column("doc_id").to_numpy(zero_copy_only=False))
            lengths.append(counts + 1)
            parts.append(ids)
            size += len(ids)
            if size >= SEGMENT_IDS:
                yield full()
                docs, lengths, parts, size, segment = [], [], [], 0, segment + 1
    if parts:
        yield full()


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of all documents to ``path`` in ascending order of ``doc_id``.

    ``documents`` has ``doc_id, text``. ``tokenizer`` is a file of the tokenizers library that
    every executor can read, of a tokenizer that splits at white space. ``end_id`` ends each
    document. A null text counts as empty and has only ``end_id``; documents of equal id are in
    order of text; null ids come first and are written as -1. An empty table gives an empty file.

    The files are Parquet. A row is a segment of whole documents, a few million ids unless one
    document is longer: their ids and lengths, and the token ids in independent range-coded
    blocks with checksums. Each task sorts and writes one range of ids, and Spark commits its
    file only once it is complete.
    """
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), "text")
    # Spark samples the keys of ranges to its driver, so the texts only order rows within a range.
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(lambda batches: _segments(batches, tokenizer, end_id), SEGMENT).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per segment its shard and number, the documents' ids, the ends of their token ids, and these."""
    for batch in batches:
        for i in range(batch.num_rows):
            shard, segment, n_ids, blocks = (batch.column(c)[i].as_py() for c in ("shard", "segment", "n_ids", "blocks"))
            docs, lengths = (np.asarray(batch.column(c)[i].values) for c in ("doc_ids", "lengths"))
            yield shard, segment, docs, np.cumsum(lengths), range_coder.decode(blocks, n_ids)


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, segment, docs, ends, ids in _documents(batches):
        ends = np.append(0, ends)
        for start in range(0, len(docs), 1000):
            own = ends[start : start + 1001]
            n = len(own) - 1
            yield pa.record_batch(
                [
                    pa.array(np.full(n, shard, np.int32)), pa.array(np.full(n, segment, np.int32)),
                    pa.array(docs[start : start + n]), pa.array(own[:-1]),
                    pa.ListArray.from_arrays((own - own[0]).astype(np.int32), pa.array(ids[own[0] : own[-1]].astype(np.int32))),
                ],
                names=["shard", "segment", "doc_id", "first", "ids"],
            )


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, segment, docs, ends, ids in _documents(batches):
        data, ends = memoryview(ids.astype("<u4").tobytes()), np.append(0, ends)
        sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        yield pa.record_batch(
            [
                pa.array(np.full(len(docs), shard, np.int32)), pa.array(np.full(len(docs), segment, np.int32)),
                pa.array(docs), pa.array(ends[:-1]), pa.array(np.diff(ends)), pa.array(sums, pa.int64()),
            ],
            names=["shard", "segment", "doc_id", "first", "n_ids", "ids_crc32"],
        )


def segment_starts(spark: SparkSession, path: str) -> DataFrame:
    """How many ids lie before each segment: ``shard, segment, before``. Reads no token ids."""
    order = Window.orderBy("shard", "segment").rowsBetween(Window.unboundedPreceding, -1)
    counts = spark.read.parquet(path).select("shard", "segment", "n_ids")  # one row per few million ids
    return counts.select("shard", "segment", F.coalesce(F.sum("n_ids").over(order), F.lit(0)).alias("before"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """What ``write_token_files`` wrote: ``doc_id, first, ids, shard, segment``.

    ``first`` counts the ids before the document in its segment. A damaged block raises.
    """
    return spark.read.parquet(path).mapInArrow(_decoded, DECODED)


def document_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files, from the decoded ids: ``doc_id, start, n_ids, ids_crc32``.

    ``start`` counts the ids of all documents before it. The CRC-32 is over its ids as
    little-endian unsigned 32-bit integers, to compare copies of the files with their source.
    """
    sums = spark.read.parquet(path).mapInArrow(_checksums, CHECKSUMS)
    placed = sums.join(segment_starts(spark, path), ["shard", "segment"])
    return placed.select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_ids", "ids_crc32")
