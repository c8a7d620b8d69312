"""A range coder for token ids that codes many blocks at once.

Each block is coded on its own, from a fresh model. Two tables predict the next id: the one that
last followed the two ids before it (order 2), and the one that last followed the id before it
(order 1). All other ids are known by class (order 0): classes are fine for small ids, which
vocabularies give to frequent tokens, and the place within a class takes plain bits. How often
either prediction was right and each class came up sets their shares of the code range, which
adapt as the block goes on. The steps of all blocks run together as numpy operations.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 2048  # short blocks make wide numpy steps
ID_BITS = 18
SHARE_BITS = 12
CONTEXT_BITS = 9
HITS = 2  # symbols 0 and 1: the order-2 and the order-1 prediction

# Symbols after the hits: ids below 16 one by one, then 16 classes from each power of two to the next.
_ids = np.arange(1 << ID_BITS)
_octave = np.maximum(np.log2(np.maximum(_ids, 1)).astype(np.int64), 4)
SYMBOL_OF = np.where(_ids < 16, _ids, 16 * (_octave - 4) + (_ids >> (_octave - 4))) + HITS
SYMBOLS = int(SYMBOL_OF[-1]) + 1
FIRST_ID = np.append(np.zeros(HITS, np.int64), np.searchsorted(SYMBOL_OF, np.arange(HITS, SYMBOLS)))
PLAIN_BITS = np.append(np.zeros(HITS, np.int64), _octave[FIRST_ID[HITS:]] - 4).astype(np.uint64)
_CONTEXT = _ids * 0x9E3779B1 >> 15 & (1 << CONTEXT_BITS) - 1
_CONTEXT_BEFORE = _ids * 0x85EBCA6B >> 15 & (1 << CONTEXT_BITS) - 1
_WORD = np.uint64(32)
_FULL = np.uint64(1 << 32)


class _Model:
    """The adaptive state of ``blocks`` blocks, equal in encoder and decoder."""

    def __init__(self, blocks: int, slots: bool):
        self.context_rows = np.arange(blocks) << CONTEXT_BITS
        self.symbol_rows = np.arange(blocks) * SYMBOLS
        self.after_one = np.zeros(blocks << CONTEXT_BITS, np.int32)
        self.after_two = np.zeros(blocks << CONTEXT_BITS, np.int32)
        self.counts = np.ones(blocks * SYMBOLS, np.int64)
        self.seen: list[np.ndarray] = []
        self.slots = slots
        self.at_one = self.at_two = self.context_rows
        self.before = np.zeros(blocks, np.int64)

    def share(self) -> None:
        """Divide the code range by the counts so far; every symbol keeps a share."""
        if self.seen:
            self.counts += np.bincount(np.concatenate(self.seen), minlength=len(self.counts))
            self.seen = []
        counts = self.counts.reshape(-1, SYMBOLS)
        shares = 1 + counts * ((1 << SHARE_BITS) - SYMBOLS) // counts.sum(axis=1, keepdims=True)
        rows = np.arange(len(shares))
        shares[rows, counts.argmax(axis=1)] += (1 << SHARE_BITS) - shares.sum(axis=1)
        starts = np.cumsum(shares, axis=1) - shares
        self.ranges = ((starts << 16) | shares).astype(np.uint32).ravel()
        if self.slots:
            self.slot_symbols = np.repeat(np.tile(np.arange(SYMBOLS, dtype=np.uint8), len(shares)), shares.ravel())

    def range_of(self, where: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and share of each block's symbol."""
        both = self.ranges[where].astype(np.uint64)
        return both >> np.uint64(16), both & np.uint64(0xFFFF)

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids that order 2 and order 1 expect."""
        return self.after_two[self.at_two], self.after_one[self.at_one]

    def learn(self, ids: np.ndarray, where: np.ndarray) -> None:
        self.after_one[self.at_one] = self.after_two[self.at_two] = ids.astype(np.int32)
        self.seen.append(where)
        context = _CONTEXT[ids]
        self.at_one = self.context_rows + context
        self.at_two = self.context_rows + (context ^ self.before)
        self.before = _CONTEXT_BEFORE[ids]


def _shares_change(step: int) -> bool:
    return step & (step - 1) == 0 if step < 2048 else step % 2048 == 0


def encode(ids: np.ndarray) -> list[bytes]:
    """Code ``ids`` in blocks of BLOCK: per block a CRC-32 and its code. The last may be shorter."""
    if not len(ids):
        return []
    if ids.max() >= 1 << ID_BITS:
        raise ValueError(f"token ids must be below {1 << ID_BITS}")
    blocks = -(-len(ids) // BLOCK)
    steps = min(BLOCK, len(ids))
    padded = np.zeros(blocks * steps, np.int64)
    padded[: len(ids)] = ids
    padded = np.ascontiguousarray(padded.reshape(blocks, steps).T)
    symbols = SYMBOL_OF[padded]
    model = _Model(blocks, slots=False)
    low, span = np.zeros(blocks, np.uint64), np.full(blocks, (1 << 64) - 1, np.uint64)
    words = np.empty((steps + 2, blocks), np.uint64)
    written = np.ones((steps + 2, blocks), bool)
    carries = []
    for step in range(steps):
        if _shares_change(step):
            model.share()
        own = padded[step]
        by_two, by_one = model.predict()
        symbol = symbols[step]
        symbol[own == by_one] = 1
        symbol[own == by_two] = 0
        where = model.symbol_rows + symbol
        unit = span >> np.uint64(SHARE_BITS)
        start, share = model.range_of(where)
        span = (unit * share) >> PLAIN_BITS[symbol]
        place = own - FIRST_ID[symbol]
        place[symbol < HITS] = 0
        moved = low + unit * start + place.view(np.uint64) * span
        if (over := moved < low).any():
            carries.append((step, np.flatnonzero(over)))
        full = span < _FULL
        words[step] = moved >> _WORD
        written[step] = full
        shift = full * _WORD
        low, span = moved << shift, span << shift
        model.learn(own, where)
    words[steps], words[steps + 1] = low >> _WORD, low & (_FULL - np.uint64(1))
    words, written = words.T, written.T
    for step, over in carries:  # a carry goes to the word written last, and on from there
        for block in over:
            at = step - 1
            while True:
                while not written[block, at]:
                    at -= 1
                words[block, at] = (words[block, at] + np.uint64(1)) & (_FULL - np.uint64(1))
                if words[block, at]:
                    break
                at -= 1
    out = []
    for block in range(blocks):
        code = words[block, written[block]].astype(">u4").tobytes()
        out.append(zlib.crc32(code).to_bytes(4, "big") + code)
    return out


def decode(coded: list[bytes], count: int) -> np.ndarray:
    """The ``count`` ids that ``encode`` turned into ``coded``. Raises if a block is damaged."""
    if not coded:
        return np.empty(0, np.int64)
    for i, block in enumerate(coded):
        if zlib.crc32(block[4:]) != int.from_bytes(block[:4], "big"):
            raise ValueError(f"block {i} is damaged")
    steps = min(BLOCK, count)
    data = np.frombuffer(b"".join(b[4:] for b in coded) + bytes(8), ">u4").astype(np.uint64)
    sizes = np.array([len(b) // 4 - 1 for b in coded])
    at = np.cumsum(sizes) - sizes
    model = _Model(len(coded), slots=True)
    slot_rows = np.arange(len(coded)) << SHARE_BITS
    span = np.full(len(coded), (1 << 64) - 1, np.uint64)
    code = (data[at] << _WORD) | data[at + 1]
    at = at + 2
    ids = np.empty((steps, len(coded)), np.int64)
    for step in range(steps):
        if _shares_change(step):
            model.share()
        by_two, by_one = model.predict()
        unit = span >> np.uint64(SHARE_BITS)
        symbol = model.slot_symbols[slot_rows + (code // unit).astype(np.int64)]
        where = model.symbol_rows + symbol
        start, share = model.range_of(where)
        code = code - unit * start
        span = (unit * share) >> PLAIN_BITS[symbol]
        place = code // span
        code = code - place * span
        own = FIRST_ID[symbol] + place.astype(np.int64)
        np.copyto(own, by_one, where=symbol == 1)
        np.copyto(own, by_two, where=symbol == 0)
        full = span < _FULL
        shift = full * _WORD
        code = (code << shift) | data[at] * full
        span = span << shift
        at = at + full
        ids[step] = own
        model.learn(own, where)
    return ids.T.ravel()[:count]
