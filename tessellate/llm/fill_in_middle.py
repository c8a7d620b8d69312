"""Fill-in-middle training texts: documents cut in three whose middle comes last."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StructType

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
_MARK_BYTES = [m.encode() for m in MARKS]
_EDGE = max(map(len, _MARK_BYTES)) - 1

# A chunk ends where the hash of the last REACH bytes has no bit of ENDS set, about once in 1,024
# bytes, but is never shorter than LEAST nor longer than MOST.
REACH, ENDS, LEAST, MOST = 32, np.uint32(0x3FF << 22), 256, 8192
PIECE = 1 << 20
CACHED_BYTES = 1 << 25
_GEAR = np.random.default_rng(1).integers(0, 1 << 32, 256, np.uint32)
_INNER_BYTES = bytes(range(0x80, 0xC0))  # all but the first byte of a character


def chunk_ends(data: bytes) -> Iterator[int]:
    """Where the chunks of ``data`` end. Equal passages are cut alike wherever they stand."""
    hits: list[int] = []
    for start in range(0, len(data), PIECE):
        before = min(start, REACH - 1)
        rolling = _GEAR[np.frombuffer(data, np.uint8, min(PIECE, len(data) - start) + before, start - before)]
        step = 1
        while step < REACH and step < len(rolling):
            rolling[step:] += rolling[:-step] << np.uint32(step)
            step *= 2
        hits += (np.flatnonzero((rolling[before:] & ENDS) == 0) + start + 1).tolist()
    at = 0
    while at < len(data):
        next_hit = bisect_left(hits, at + LEAST)
        at = min(len(data), at + MOST, hits[next_hit] if next_hit < len(hits) else len(data))
        yield at


class ChunkSummaries:
    """What was found in chunks seen before: their number of characters, and whether they hold a mark.

    Chunks are looked up by their whole content. The oldest go once ``limit`` bytes are held.
    """

    def __init__(self, limit: int = CACHED_BYTES):
        self.limit, self.held, self.seen = limit, 0, {}

    def of(self, chunk: bytes) -> tuple[int, bool]:
        found = self.seen.get(chunk)
        if found is None:
            found = len(chunk.translate(None, _INNER_BYTES)), any(m in chunk for m in _MARK_BYTES)
            self.seen[chunk] = found
            self.held += len(chunk)
            while self.held > self.limit:
                oldest = next(iter(self.seen))
                del self.seen[oldest]
                self.held -= len(oldest)
        return found


def locate_cuts(data: bytes, draws: tuple[int, int], summaries: ChunkSummaries) -> tuple[int, bool, list[int], list[int]]:
    """Length of the UTF-8 text ``data`` in characters, whether it holds a mark, and its two cuts.

    A draw ``h`` cuts after ``h % (length + 1)`` characters. Cuts come in ascending order, in
    characters and in bytes. Lengths are added up over chunks, so only the chunks with a cut are
    looked into.
    """
    ends = list(chunk_ends(data))
    starts = [0, *ends]
    counts, marked, edge = [], False, b""
    for start, end in zip(starts, ends):
        chunk = data[start:end]
        count, inside = summaries.of(chunk)
        counts.append(count)
        marked = marked or inside or any(m in edge + chunk[:_EDGE] for m in _MARK_BYTES)
        edge = (edge + chunk[-_EDGE:])[-_EDGE:]
    before = [0, *accumulate(counts)]
    length = before[-1]
    cuts = sorted(h % (length + 1) for h in draws)
    places = []
    for cut in cuts:
        k = bisect_right(before, cut) - 1
        if k == len(ends):
            places.append(len(data))
        else:
            chunk = np.frombuffer(data, np.uint8, ends[k] - starts[k], starts[k])
            places.append(starts[k] + int(np.flatnonzero((chunk & 0xC0) != 0x80)[cut - before[k]]))
    return length, marked, cuts, places


_CUT = StructType().add("n", LongType()).add("marked", BooleanType()).add("cuts", ArrayType(LongType())).add("bytes", ArrayType(IntegerType()))


@F.arrow_udf(_CUT)
def _cut(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    summaries = ChunkSummaries()
    for text, first, second in columns:
        rows = [
            locate_cuts(data.as_py(), draws, summaries) for data, *draws in zip(text, first.to_pylist(), second.to_pylist())
        ]
        types = [pa.int64(), pa.bool_(), pa.list_(pa.int64()), pa.list_(pa.int32())]
        values = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]
        yield pa.StructArray.from_arrays(values, ["n", "marked", "cuts", "bytes"])


def _draw(digest: Column, k: int) -> Column:
    return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")


def fill_in_middle(documents: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Each document rearranged so that a model learns to fill gaps.

    ``documents`` has ``doc_id, text``; other columns are ignored. A text is cut in prefix, middle and
    suffix at two places drawn from a hash of ``seed`` and ``doc_id``, so reruns agree. ``form`` is

    * ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle,
    * ``spm``, for ``suffix_first_percent`` of the cut texts: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle,
    * ``plain``, the text as it is: for ``plain_percent`` of all, for empty and null texts, and for texts that
      hold a mark already, as these could not be told apart.

    Returns ``doc_id, n`` (characters), ``form, prefix_chars, middle_chars`` (null if plain), ``output``.
    A null ``doc_id`` is hashed as an empty one. Nothing is shuffled.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("data"), F.sha2(name.cast("binary"), 256).alias("digest"))
    rows = rows.withColumn("cut", _cut("data", _draw(F.col("digest"), 0), _draw(F.col("digest"), 1)))
    n = F.col("cut.n")
    plain = (n == 0) | F.col("cut.marked") | (_draw(F.col("digest"), 2) % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(_draw(F.col("digest"), 3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = rows.select("doc_id", "data", n.alias("n"), form.alias("form"), F.col("cut.cuts").alias("cuts"), F.col("cut.bytes").alias("at"))
    first, last = F.get("at", F.lit(0)), F.get("at", F.lit(1))
    part = lambda start, end: F.substring(F.col("data"), start + 1, end - start).cast("string")
    prefix, middle, suffix = part(F.lit(0), first), part(first, last), part(last, F.octet_length("data"))
    output = (
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("data").cast("string"))
    )
    cut = lambda value: F.when(F.col("form") != "plain", value)
    return rows.select(
        "doc_id", "n", "form", cut(F.get("cuts", F.lit(0))).alias("prefix_chars"),
        cut(F.get("cuts", F.lit(1)) - F.get("cuts", F.lit(0))).alias("middle_chars"), output.alias("output"),
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` of."""
    parts = F.split(output, "|".join(MARKS))
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(output)
