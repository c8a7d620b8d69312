"""Formatting conversations as training text, assembled column by column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A turn reads <s>role\ntext</s>. A backslash after the first character disarms these strings in
# texts: <s>, </s>, [INST], [/INST]. Strings that have backslashes there get one more.
OPEN, CLOSE = b"<s>", b"</s>"
CONTROL = r"([<\[])(\\*)(/?(?:s>|INST\]))"
ESCAPED = r"([<\[])\\(\\*)(/?(?:s>|INST\]))"
FORMATTED = (
    "conv_id bigint, piece bigint, n_turns int, text string, loss_starts array<int>, loss_lengths array<int>"
)


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, pattern=CONTROL, replacement=r"\1\\\2\3")


def unescape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, pattern=ESCAPED, replacement=r"\1\2\3")


def _role_line(roles: pa.Array) -> pa.Array:
    return pc.replace_substring(pc.replace_substring(escape(roles), "\\", "\\\\"), "\n", "\\n")


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the length of each text."""
    texts = pc.cast(texts, pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, np.diff(offsets)


def _assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All turns' bytes one after the other, where each turn begins, and where its text does."""
    n = len(texts)
    role_bytes, role_lengths = _bytes_of(_role_line(roles))
    text_bytes, text_lengths = _bytes_of(escape(texts))
    lengths = np.stack(
        [np.full(n, len(OPEN)), role_lengths, np.ones(n, np.int64), text_lengths, np.full(n, len(CLOSE))], axis=1
    )
    begins = np.concatenate([[0], np.cumsum(lengths)])
    segments = begins[:-1].reshape(n, 5)
    out = np.empty(begins[-1], np.uint8)
    for k, fixed in ((0, OPEN), (2, b"\n"), (4, CLOSE)):
        out[segments[:, k, None] + np.arange(len(fixed))] = np.frombuffer(fixed, np.uint8)
    for k, data, sizes in ((1, role_bytes, role_lengths), (3, text_bytes, text_lengths)):
        shift = segments[:, k] - (np.cumsum(sizes) - sizes)
        out[np.arange(len(data)) + np.repeat(shift, sizes)] = data
    return out, np.append(segments[:, 0], begins[-1]), segments[:, 3]


def _formatted(batches: Iterator[pa.RecordBatch], learned: str) -> Iterator[pa.RecordBatch]:
    piece = TaskContext.get().partitionId() << 32
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id").to_numpy(zero_copy_only=False)
        data, turns, texts = _assemble(batch.column("role"), batch.column("text"))
        firsts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        counts = np.diff(np.append(firsts, len(ids)))
        offsets = turns[np.append(firsts, len(ids))]
        loss = np.asarray(pc.equal(batch.column("role"), learned).to_numpy(zero_copy_only=False), bool)
        owner = np.repeat(np.arange(len(firsts)), counts)
        per_piece = np.append(0, np.cumsum(np.bincount(owner[loss], minlength=len(firsts)))).astype(np.int32)
        begins = (texts - offsets[owner])[loss].astype(np.int32)
        sizes = (turns[1:] - len(CLOSE) - texts)[loss].astype(np.int32)
        yield pa.record_batch(
            [
                pa.array(ids[firsts]), pa.array(piece + np.arange(len(firsts))), pa.array(counts.astype(np.int32)),
                pa.StringArray.from_buffers(len(firsts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)),
                pa.ListArray.from_arrays(per_piece, pa.array(begins)), pa.ListArray.from_arrays(per_piece, pa.array(sizes)),
            ],
            names=["conv_id", "piece", "n_turns", "text", "loss_starts", "loss_lengths"],
        )
        piece += len(firsts)


def format_conversations(conversations: DataFrame, learned: str = "assistant") -> DataFrame:
    """Conversations as training text with the spans that count for the loss.

    ``conversations`` has ``conv_id, turn, role, text``. Returns ``conv_id, piece, n_turns, text,
    loss_starts, loss_lengths``: a conversation's text is that of its pieces by ascending
    ``piece``, and the spans are those of the texts of role ``learned``, in bytes of the piece.
    Null roles and texts count as empty, null turns come first, and turns of equal number are in
    order of role and text. An empty table gives an empty result. A null ``conv_id`` is left out.

    Rows are sorted by conversation and turn over all tasks, so a very long conversation is
    formatted by several of them and no task needs all of one.
    """
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    # Spark samples the keys of ranges to its driver, so the texts only order rows within a range.
    ranges = rows.repartitionByRange("conv_id", "turn")
    ordered = ranges.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    return ordered.mapInArrow(lambda batches: _formatted(batches, learned), FORMATTED)


def parse_text(text: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a formatted text."""
    turns = [t.split("\n", 1) for t in text.removeprefix(OPEN.decode()).removesuffix(CLOSE.decode()).split((CLOSE + OPEN).decode())]
    if not text:
        return []
    roles = [r.replace("\\\\", "\0").replace("\\n", "\n").replace("\0", "\\") for r, _ in turns]
    return list(zip(unescape(pa.array(roles, pa.string())).to_pylist(), unescape(pa.array([t for _, t in turns], pa.string())).to_pylist()))


def loss_texts(text: str, starts: list[int], lengths: list[int]) -> list[str]:
    """The texts under the loss mask, as they were before formatting."""
    data = text.encode()
    return unescape(pa.array([data[a : a + n].decode() for a, n in zip(starts, lengths)], pa.string())).to_pylist()
