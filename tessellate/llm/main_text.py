"""The main text of web pages, by a linear-chain conditional random field over their text blocks."""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

MATH = frozenset("annotation annotation-xml maction math menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
INLINE = MATH | frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Their content is never text of the page.
UNSEEN = frozenset("head script style noscript template svg iframe object select textarea button annotation annotation-xml".split())
# What can stand in a head. Anything else ends a head that is still open, as in browsers.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
# Tags whose start ends an open tag of the same kind, as browsers do.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
WITHIN = frozenset("ul ol dl table tbody article section main div nav aside header footer form".split())
FEATURES = 1 << 13
ATTRIBUTE_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    text: str
    path: tuple[str, ...]
    linked: int


class _Blocks(HTMLParser):
    """Collects the text between block-level tags, with the tags and names around it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, str]] = []
        self.parts: list[str] = []
        self.linked = self.unseen = self.links = 0

    def finish(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, tuple(x for tag, names in self.open if tag not in INLINE for x in (tag, names)), self.linked))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:
            self._leave_head()
        if tag == "body":
            self.unseen = 0  # whatever the head left open
        if tag in INLINE:
            if tag in ("br", "mtd"):
                self.parts.append(" ")
        else:
            self.finish()
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in CLOSES.get(tag, ()):
                    self._close(i)
                    break
                if self.open[i][0] in WITHIN:
                    break
        if tag not in VOID:
            names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            self.open.append((tag, names))
            self.unseen += tag in UNSEEN
            self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.finish()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self._close(i)
                return
            if tag in INLINE and self.open[i][0] not in INLINE:
                return

    def _leave_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self._close(len(self.open) - 1)

    def _close(self, i: int) -> None:
        for tag, _ in self.open[i:]:
            self.unseen = max(self.unseen - (tag in UNSEEN), 0)
            self.links = max(self.links - (tag == "a"), 0)
        del self.open[i:]

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._leave_head()
        if not self.unseen:
            self.parts.append(data)
            self.linked += len(data.strip()) if self.links else 0


def text_blocks(html: str | None) -> list[Block]:
    """The visible text blocks of a page in order, white space turned into single spaces."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.finish()
    return parser.blocks


def _slot(name: str) -> int:
    return zlib.crc32(name.encode("utf-8", "surrogatepass")) % FEATURES


def _features(blocks: list[Block], known: dict) -> tuple[np.ndarray, np.ndarray]:
    """The hashed features of all blocks, and which block each belongs to."""
    found, owner = [], []
    n = len(blocks)
    for i, b in enumerate(blocks):
        around = known.get(b.path)
        if around is None:
            tags = b.path[::2]
            words = {w.lower() for names in b.path[1::2] for w in ATTRIBUTE_WORD.findall(names)}
            around = sorted({_slot(f"in {t}") for t in tags} | {_slot(f"named {w}") for w in words})
            around += [_slot(f"leaf {tags[-1] if tags else ''}"), _slot("named " if words else "unnamed")]
            if len(known) < 10_000:
                known[b.path] = around
        size = len(b.text)
        text = (
            f"long {min(size.bit_length(), 10)}", f"linked {4 * b.linked // size}",
            f"ends {b.text[-1] in '.!?:;\"'}", f"at {4 * i // n}", "always",
        )
        mine = around + [_slot(t) for t in text]
        found += mine
        owner += [i] * len(mine)
    return np.array(found, np.int64), np.array(owner, np.int64)


@dataclass(frozen=True)
class MainTextModel:
    """Weights for "main text" against "other" per feature, and per pair of neighbouring labels."""

    weights: np.ndarray
    moves: np.ndarray

    def choose(self, blocks: list[Block], known: dict | None = None) -> list[bool]:
        """The likeliest labels of a page's blocks, by Viterbi."""
        if not blocks:
            return []
        features, owner = _features(blocks, {} if known is None else known)
        scores = np.bincount(owner, self.weights[features], len(blocks)).tolist()
        (oo, om), (mo, mm) = self.moves.tolist()
        other, main, back = 0.0, scores[0], []
        for s in scores[1:]:
            back.append((main + mo > other + oo, main + mm > other + om))
            other, main = max(other + oo, main + mo), max(other + om, main + mm) + s
        label = main > other
        labels = [label]
        for step in reversed(back):
            label = step[label]
            labels.append(label)
        return labels[::-1]

    def extract(self, html: Column) -> Column:
        """The main text of each page: its blocks in order, one line each; empty if there is none."""

        def texts(pages: pa.Array) -> pa.Array:
            found, known = [], {}
            for page in pages:
                blocks = text_blocks(page.as_py())
                found.append("\n".join(b.text for b, keep in zip(blocks, self.choose(blocks, known)) if keep))
            return pa.array(found, pa.string())

        return F.arrow_udf(texts, StringType())(html)


def fit_main_text(labelled: DataFrame, most_pages: int = 5_000, rounds: int = 300) -> MainTextModel:
    """Learn from ``labelled`` pages (``html, main_text``), of which at most ``most_pages`` are used.

    ``main_text`` holds the lines of the page's main text; a block is labelled by whether its text
    is the next of these lines. Null counts as empty. The weights maximise the likelihood of all
    pages' label sequences, less a penalty on their squares.
    """
    pages = labelled.select("html", F.coalesce("main_text", F.lit("")).alias("main_text")).limit(most_pages).collect()
    features, owners, labels, firsts, known, n = [], [], [], [], {}, 0
    for page in pages:
        blocks = text_blocks(page.html)
        lines = iter(page.main_text.split("\n"))
        line = next(lines, None)
        firsts.append(n)
        for b in blocks:
            labels.append(b.text == line)
            if labels[-1]:
                line = next(lines, None)
        if blocks:
            f, o = _features(blocks, known)
            features.append(f)
            owners.append(o + n)
            n += len(blocks)
        else:
            firsts.pop()
    if not n:
        return MainTextModel(np.zeros(FEATURES), np.zeros((2, 2)))
    feature, owner, truth = np.concatenate(features), np.concatenate(owners), np.array(labels, int)
    sizes = np.diff(np.append(firsts, n))
    longest = sizes.max()
    grid = np.minimum(np.array(firsts)[:, None] + np.arange(longest), n - 1)
    inside = np.arange(longest) < sizes[:, None]
    y = truth[grid]
    together = inside[:, 1:]
    seen_moves = np.stack([[(together & (y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    weights, moves = np.zeros(FEATURES), np.zeros((2, 2))
    size_w, size_m = np.full(FEATURES, 1e-8), np.full((2, 2), 1e-8)
    for _ in range(rounds):
        scores = np.bincount(owner, weights[feature], n)[grid]
        unary = np.stack([np.zeros_like(scores), scores], axis=2)
        ahead, behind = np.zeros_like(unary), np.zeros_like(unary)
        ahead[:, 0] = unary[:, 0]
        for t in range(1, longest):
            new = np.logaddexp(ahead[:, t - 1, :1] + moves[0], ahead[:, t - 1, 1:] + moves[1]) + unary[:, t]
            ahead[:, t] = np.where(inside[:, t, None], new, ahead[:, t - 1])
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
        for t in range(longest - 2, -1, -1):
            after = unary[:, t + 1] + behind[:, t + 1]
            new = np.logaddexp(after[:, :1] + moves[:, 0], after[:, 1:] + moves[:, 1])
            behind[:, t] = np.where(inside[:, t + 1, None], new, 0.0)
        main = np.exp(np.minimum(ahead[:, :, 1] + behind[:, :, 1] - total[:, None], 0))
        pairs = ahead[:, :-1, :, None] + moves + (unary[:, 1:] + behind[:, 1:])[:, :, None, :] - total[:, None, None, None]
        expected = np.where(together[:, :, None, None], np.exp(np.minimum(pairs, 0)), 0).sum(axis=(0, 1))
        off = np.zeros(n)
        off[grid[inside]] = (y - main)[inside]
        step_w = np.bincount(feature, off[owner], FEATURES) / len(sizes) - 1e-4 * weights
        step_m = (seen_moves - expected) / len(sizes) - 1e-4 * moves
        size_w, size_m = size_w + step_w**2, size_m + step_m**2
        weights, moves = weights + 0.5 * step_w / np.sqrt(size_w), moves + 0.5 * step_m / np.sqrt(size_m)
    return MainTextModel(weights, moves)
