"""Document fingerprints of closed syncmers, compared by position."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

GRAM, INNER = 16, 6
ANCHORS = 64
# Of long texts all anchors with a smaller hash are kept, about one in 44 characters.
ALWAYS = 1 << 29


def _runs(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` values, built from runs that double in length."""
    reach = 1
    while reach < length:
        step = min(reach, length - reach)
        values = values[:-step] * np.uint64(0x9E3779B97F4A7C15) + (values[step:] ^ (values[step:] >> np.uint64(31)))
        reach += step
    mixed = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(27))


def _least(values: np.ndarray, length: int) -> np.ndarray:
    reach = 1
    while reach < length:
        step = min(reach, length - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def fingerprint_texts(texts: list[str | None]) -> list[str]:
    """A fingerprint per text; null counts as empty and has the empty fingerprint.

    A run of GRAM code points is a closed syncmer if the smallest hash among its inner runs of
    INNER code points is its first or last one. Whether it is one depends on the run alone, so an
    edit elsewhere changes no anchor. The fingerprint lists the ANCHORS anchors of smallest hash
    and all others below ALWAYS, each with its position, as fixed-width hexadecimal. A text without a syncmer is one anchor.
    """
    texts = [t or "" for t in texts]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    at = hashes = owner = np.empty(0, np.int64)
    if len(points) >= GRAM:
        inner = _runs(points, INNER)
        least = _least(inner, GRAM - INNER + 1)
        edge = (inner[: len(least)] == least) | (inner[GRAM - INNER :] == least)
        at = np.flatnonzero(edge)
        owner = np.searchsorted(ends, at, side="right")
        inside = at + GRAM <= ends[owner]
        at, owner = at[inside], owner[inside]
        hashes = _runs(points, GRAM)[at] >> np.uint64(32)
    keys = (owner.astype(np.uint64) << np.uint64(32)) | hashes.astype(np.uint64)
    order = np.argsort(keys, kind="stable")  # of equal anchors the first stays
    keys, at = keys[order], at[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[1:] != keys[:-1]
    keys, at = keys[fresh], at[fresh]
    owner = (keys >> np.uint64(32)).astype(np.int64)
    first = np.searchsorted(owner, np.arange(len(texts)))
    last = np.searchsorted(owner, np.arange(len(texts)), side="right")
    always = np.searchsorted(keys, (np.arange(len(texts), dtype=np.uint64) << np.uint64(32)) | np.uint64(ALWAYS))
    last = np.minimum(last, np.maximum(first + ANCHORS, always))
    pairs = np.empty((len(keys), 2), ">u4")
    pairs[:, 0] = keys & np.uint64(0xFFFFFFFF)
    pairs[:, 1] = at - starts[owner] if len(at) else 0
    out = []
    for i, text in enumerate(texts):
        if first[i] < last[i]:
            out.append(pairs[first[i] : last[i]].tobytes().hex())
        elif text:
            whole = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
            out.append(f"{int(_runs(whole, len(whole))[0]) >> 32:08x}00000000")
        else:
            out.append("")
    return out


def likeness_of(a: str, b: str) -> float:
    """How much two texts have in common, from 0 to 1, by their fingerprints.

    Of the smallest anchors of both texts together, those count that both have and that moved as far
    as the next common anchor before or after them, give or take a word; so edits in between cost
    only the anchors they touch. If more anchors moved by one same distance, these count. The result estimates twice the common anchors over the sum of both texts' anchors.
    Equal fingerprints give 1; an empty one is like nothing but another empty one.
    """
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(s), ">u4").astype(np.int64).reshape(-1, 2) for s in (a, b))
    if not len(x) or not len(y):
        return 0.0
    both, i, j = np.intersect1d(x[:, 0], y[:, 0], assume_unique=True, return_indices=True)
    # Beyond the last anchor of a full list, or ALWAYS, nothing is known about its text.
    limit = min([max(s[-1, 0], ALWAYS - 1) for s in (x, y) if len(s) >= ANCHORS], default=1 << 32)
    known = both <= limit
    i, j = i[known], j[known]
    order = np.argsort(x[i, 1])
    moved = (x[i, 1] - y[j, 1])[order]
    alike = np.abs(np.diff(moved)) <= GRAM
    supported = np.append(alike, False) | np.append(False, alike) if len(moved) else alike
    common = max(supported.sum(), np.unique(moved, return_counts=True)[1].max(initial=0))
    total = (x[:, 0] <= limit).sum() + (y[:, 0] <= limit).sum()
    return float(2 * common / total)


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """``fingerprint_texts`` for a column."""
    found: list[str] = []
    part: list[str | None] = []
    size = 0
    for value in text:  # half a million code points at once, whatever the batch holds
        part.append(value.as_py())
        size += len(part[-1] or "")
        if size > 500_000:
            found += fingerprint_texts(part)
            part, size = [], 0
    if part:
        found += fingerprint_texts(part)
    return pa.array(found, pa.string())


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """``likeness_of`` for two columns of fingerprints; null counts as the empty fingerprint."""
    return pa.array([likeness_of(x or "", y or "") for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())
