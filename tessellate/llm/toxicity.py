"""Toxic texts by a support vector machine over a gapped subsequence kernel of short spans."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from tessellate.llm.near_duplicates import shingles
from tessellate.llm.text import stored

FEATURES = 1 << 18
MOST_UNITS = 6  # words in a span, or characters where words have no spaces between them
GAP_DECAY = 0.6
# Distances of the second and third letter from the first, with up to three letters between them.
GAPS = [(i, j) for j in range(2, 6) for i in range(1, j)]
SPACE = 32
SECOND = 0xF0000  # marks the second symbol of a character that is a unit by itself
UNSPACED = [(0xE00, 0x10A0), (0x1780, 0x1800), (0x3040, 0x3100), (0x3400, 0xA000), (0xF900, 0xFB00), (0x20000, 0x40000)]


def _symbol(character: str) -> int:
    """The letter's code point in lower case, Latin and Greek accents aside; SPACE; 0 for all else."""
    if character.isspace():
        return SPACE
    if not character.isalpha() and (unicodedata.category(character)[0] != "M" or unicodedata.combining(character)):
        return 0
    base, *rest = unicodedata.normalize("NFKD", character)
    plain = ord(base) < 0x400 and all(map(unicodedata.combining, rest))
    return ord((base if plain else character).lower()[0])


_SYMBOL = np.array([_symbol(chr(i)) if not 0xD800 <= i < 0xE000 else 0 for i in range(0x20000)], np.uint32)


def _mixed(values: np.ndarray, seed: int) -> np.ndarray:
    values = (values + np.uint32(seed)) * np.uint32(0x9E3779B1)
    values = (values ^ (values >> np.uint32(15))) * np.uint32(0x85EBCA77)
    return values ^ (values >> np.uint32(13))


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


@dataclass(frozen=True)
class Spans:
    """Spans of a sequence of symbols, each from ``start`` up to ``end``."""

    symbols: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """The product of each span's subsequence features with ``weights``, over the features' norm.

        A feature is three symbols in order; every symbol skipped between them costs GAP_DECAY.
        """
        a, b, c = (_mixed(self.symbols, seed) for seed in (1, 2, 3))
        size = self.end - self.start
        sums, norms = np.zeros(len(size)), np.full(len(size), 1e-12)
        for j in range(2, 6):
            until = np.zeros(len(a) + 1)  # sums over the features that start before each place
            if len(a) > j:
                found = sum(weights[(a[:-j] ^ b[i : i - j] ^ c[j:]) >> np.uint32(14)] for i in range(1, j))
                np.cumsum(found, out=until[1 : len(found) + 1])
            inside = np.maximum(size - j, 0)
            cost = GAP_DECAY ** (j - 2)
            sums += cost * (until[self.start + inside] - until[self.start])
            norms += cost**2 * (j - 1) * inside
        return sums / np.sqrt(norms)

    def hashes(self) -> np.ndarray:
        """A hash of each span's symbols, wherever it stands."""
        base = np.uint64(0x9E3779B97F4A7C15)
        inverse = np.uint64(pow(int(base), -1, 1 << 64))
        n = len(self.symbols)
        powers, back = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, x)])) for x in (base, inverse))
        until = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(self.symbols, 4) * powers[:-1])])
        found = (until[self.end] - until[self.start]) * back[self.start]
        return ((found ^ (found >> np.uint64(32))) * base).view(np.int64)

    def text(self, i: int) -> str:
        return self.symbols[self.start[i] : self.end[i]].tobytes().decode("utf-32-le")


def _listed(spans: list[str]) -> Spans:
    ends = np.cumsum([len(s) for s in spans])
    return Spans(_points("".join(spans)), ends - [len(s) for s in spans], ends)


def text_spans(texts: list[str]) -> tuple[Spans, np.ndarray, np.ndarray]:
    """All runs of up to MOST_UNITS words, whose text each is from, and how many words it has.

    A word's span holds the space on both sides. In scripts without spaces each character counts
    as a word and has two symbols, so that two characters have features. Three or more single
    letters in a row are one word, so spacing a word out doesn't hide it.
    """
    points = _points("".join(f" {t} " for t in texts))
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.fromiter(map(len, texts), np.int64, len(texts)) + 2)
    symbols = np.where(points < 0x20000, _SYMBOL[np.minimum(points, 0x1FFFF)], points)
    real = symbols > 0
    symbols, owner = symbols[real], owner[real]
    space = symbols == SPACE
    real = ~space
    real[0:1] = True
    real[1:] |= ~space[:-1] | (owner[1:] != owner[:-1])
    symbols, owner = symbols[real], owner[real]
    alone = np.zeros(len(symbols) + 4, bool)  # spaces between two single letters, moved by two
    space = symbols == SPACE
    if len(symbols) > 4:
        alone[4:-4] = space[2:-2] & space[:-4] & space[4:] & ~space[1:-3] & ~space[3:-1] & (owner[:-4] == owner[4:])
    real = ~(alone[2:-2] & (alone[:-4] | alone[4:]))
    symbols, owner = symbols[real], owner[real]
    unit = np.zeros(len(symbols), bool)
    if len(symbols) and symbols.max() >= UNSPACED[0][0]:
        for low, high in UNSPACED:
            unit |= (symbols >= low) & (symbols < high)
        times = 1 + unit
        second = np.cumsum(times)[unit] - 1
        symbols, owner, unit = np.repeat(symbols, times), np.repeat(owner, times), np.repeat(unit, times)
        symbols[second] = SECOND | (symbols[second] & 0xFFFF)
    space = symbols == SPACE
    first = ~space
    first[1:] &= space[:-1] | unit[1:] | unit[:-1]
    first &= symbols < SECOND
    last = ~space
    last[:-1] &= space[1:] | first[1:]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    whose = owner[start]
    start, end = start - (space[start - 1] & ~unit[start]), end + (space[np.minimum(end, len(space) - 1)] & ~unit[end - 1])
    starts, ends, owners, units = [], [], [], []
    for n in range(1, min(MOST_UNITS, len(start)) + 1):
        together = whose[: len(start) - n + 1] == whose[n - 1 :]
        starts.append(start[: len(start) - n + 1][together])
        ends.append(end[n - 1 :][together])
        owners.append(whose[n - 1 :][together])
        units.append(np.full(len(starts[-1]), n))
    none = [np.empty(0, np.int64)]
    return Spans(symbols, np.concatenate(starts or none), np.concatenate(ends or none)), np.concatenate(owners or none), np.concatenate(units or none)


def _in_parts(texts: pa.Array, most: int = 500_000) -> Iterator[list[str]]:
    """The texts in lists of about ``most`` characters; null counts as empty."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size > most:
            yield part
            part, size = [], 0
    if part:
        yield part


def _features(span: str) -> np.ndarray:
    """The span's features as a vector of about length one."""
    symbols = _points(span)
    a, b, c = (_mixed(symbols, seed) for seed in (1, 2, 3))
    found, norm = np.zeros(FEATURES), 1e-12
    for i, j in GAPS:
        if len(symbols) > j:
            cost = GAP_DECAY ** (j - 2)
            np.add.at(found, (a[:-j] ^ b[i : i - j] ^ c[j:]) >> np.uint32(14), cost)
            norm += cost**2 * (len(symbols) - j)
    return found / np.sqrt(norm)


def _separate(spans: list[str], signs: np.ndarray, landmarks: list[str], penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """A squared-hinge support vector machine over the Nyström features of ``landmarks``.

    Returns its weights per subsequence and its bias.
    """
    examples = _listed(spans + landmarks)
    kernel = np.stack([examples.sums(_features(m)) for m in landmarks], axis=1)
    own = kernel[len(spans) :]
    values, vectors = np.linalg.eigh((own + own.T) / 2)
    root = vectors / np.sqrt(np.maximum(values, 1e-6))
    x = np.hstack([kernel[: len(spans)] @ root, np.ones((len(spans), 1))])
    share = np.where(signs > 0, 0.5 / max((signs > 0).sum(), 1), 0.5 / max((signs < 0).sum(), 1))
    w = np.zeros(x.shape[1])
    for _ in range(50):
        inside = signs * (x @ w) < 1
        own, weight = x[inside], share[inside, None]
        new = np.linalg.solve((own * weight).T @ own + penalty * np.eye(len(w)), (own * weight).T @ signs[inside])
        if np.abs(new - w).max() < 1e-9:
            break
        w = new
    weights = np.zeros(FEATURES)
    for mark, share_of_mark in zip(landmarks, root @ w[:-1]):
        weights += share_of_mark * _features(mark)
    return weights, float(w[-1])


@dataclass(frozen=True)
class ToxicityModel:
    """``score`` gives the probability that a text would be labelled toxic."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def worst(self, texts: pa.Array) -> tuple[np.ndarray, list[str]]:
        """Per text the margin of its most toxic span, and that span; -2 and empty without words."""
        margins, worst = [], []
        for part in _in_parts(texts):
            spans, owner, _ = text_spans(part)
            found = np.maximum(spans.sums(self.weights) + self.bias, -2.0)
            best = np.full(len(part), -2.0)
            np.maximum.at(best, owner, found)
            where = np.full(len(part), -1)
            at = np.flatnonzero(found == best[owner])[::-1]
            where[owner[at]] = at
            margins.append(best)
            worst += [spans.text(i) if i >= 0 else "" for i in where]
        return np.concatenate(margins) if margins else np.empty(0), worst

    def margins(self, texts: pa.Array) -> np.ndarray:
        return self.worst(texts)[0]

    def score(self, text):
        """The score column of a text column; null and empty texts have a score as well."""

        def scores(batch: pa.Array) -> pa.Array:
            return pa.array(1 / (1 + np.exp(-np.clip(self.slope * self.margins(batch) + self.offset, -30, 30))))

        return F.arrow_udf(scores, DoubleType())(text)


@F.arrow_udf(ArrayType(LongType()))
def _span_hashes(texts: pa.Array) -> pa.Array:
    """The distinct spans of each text as hashes."""
    found = []
    for part in _in_parts(texts):
        spans, owner, _ = text_spans(part)
        hashes = spans.hashes()
        order = np.argsort(owner, kind="stable")
        found += [np.unique(h) for h in np.split(hashes[order], np.searchsorted(owner[order], np.arange(1, len(part))))]
    return pa.array(found, pa.list_(pa.int64()))


class _Wanted:
    """Finds the spans of a sorted array of hashes in texts."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self.likely = np.zeros(1 << 20, bool)
        self.likely[hashes >> 44] = True

    def find(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, Spans]:
        """The text and the hash of each span found, once per text, its number of words and the span."""
        spans, owner, units = text_spans(texts)
        hashes = spans.hashes()
        at = np.flatnonzero(self.likely[hashes >> 44])
        place = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        held = self.hashes[place] == hashes[at]
        both, once = np.unique(owner[at[held]].astype(np.int64) * len(self.hashes) + place[held], return_index=True)
        at = at[held][once]
        return both // len(self.hashes), both % len(self.hashes), units[at], Spans(spans.symbols, spans.start[at], spans.end[at])


def _holders(texts: DataFrame, hashes: np.ndarray) -> DataFrame:
    """Which of the spans each text holds: ``key, place, span, units``."""
    wanted = _Wanted(hashes)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for part in _in_parts(batch.column("text")):
                owner, place, units, spans = wanted.find(part)
                found = [keys[owner], place, units, pa.array([spans.text(i) for i in range(len(place))], pa.string())]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["key", "place", "units", "span"])
                keys = keys[len(part) :]

    return texts.select("key", "text").mapInArrow(find, "key long, place long, units long, span string")


def _counts(texts: DataFrame, hashes: np.ndarray) -> np.ndarray:
    """How many texts hold each of the spans."""
    wanted = _Wanted(hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(len(hashes), np.int64)
        for batch in batches:
            for part in _in_parts(batch.column("text")):
                times += np.bincount(wanted.find(part)[1], minlength=len(hashes))
        some = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(times[some])], ["place", "times"])

    found = texts.select("text").mapInArrow(count, "place long, times long").groupBy("place").agg(F.sum("times").alias("times")).toPandas()
    times = np.zeros(len(hashes), np.int64)
    times[found.place.to_numpy(np.int64)] = found.times.to_numpy(np.int64)
    return times


def _telling_spans(sample: DataFrame, texts: int, toxic: int, characters: int, least: float) -> list[str]:
    """Spans that tell toxic texts from others.

    Spans twice as significant as asked for are taken at once, the most significant first, unless
    one is part of another. The others follow one by one, each the most significant among the toxic
    texts that no earlier span explains, so that chance neighbours of a rare insult don't count.
    There are far more spans of several words than words, so these must also be too frequent in
    toxic texts for the best of as many chance spans as the texts have characters.
    """
    base = toxic / texts

    def significance(hits, clean):
        return (hits - base * (hits + clean)) / (base * (1 - base) * (hits + clean)) ** 0.5

    # A span with fewer hits would not be significant even if no clean text held it.
    least_hits = max(2, int(np.ceil(least**2 * base / (1 - base) - 1e-9)))
    found = (
        sample.where("toxic = 1").select(F.explode(_span_hashes("text")).alias("hash")).groupBy("hash").agg(F.count(F.lit(1)).alias("hits"))
        .where(F.col("hits") >= least_hits).toPandas().sort_values("hash")
    )
    hashes, hits = found["hash"].to_numpy(np.int64), found["hits"].to_numpy(np.int64)
    if not len(hashes):
        return []
    clean = _counts(sample.where("toxic = 0"), hashes)
    likely = significance(hits, clean) >= least
    hashes, hits, clean = hashes[likely], hits[likely], clean[likely]
    if not len(hashes):
        return []
    share = hits / (hits + clean)
    surprise = hits * np.log(share / base) + clean * np.log(np.maximum(1 - share, 1e-12) / (1 - base))
    rows = _holders(sample.where("toxic = 1"), hashes).toPandas()
    rows = rows[(rows.units == 1) | (surprise[rows.place] >= np.log(characters) + 3)]
    held = {span: set(keys) for span, keys in rows.groupby("span").key}
    without = dict(zip(rows.span, clean[rows.place].tolist()))
    order = sorted(held, key=lambda s: (-significance(len(held[s]), without[s]), len(s), s))
    telling: list[str] = []
    for span in order:
        if significance(len(held[span]), without[span]) < 2 * least:
            break
        if not any(t in span or span in t for t in telling):
            telling.append(span)
    explained = set().union(*[held[s] for s in telling])
    held = {s: keys for s, keys in held.items() if not any(t in s or s in t for t in telling)}
    while True:
        held = {s: rest for s, keys in held.items() if len(rest := keys - explained) > 1}
        best = max(held, key=lambda s: (significance(len(held[s]), without[s]), -len(s), s), default=None)
        if best is None or significance(len(held[best]), without[best]) < least:
            return telling
        explained = held.pop(best)
        telling.append(best)


def _worst_spans(texts: DataFrame, model: ToxicityModel, known: list[str]) -> DataFrame:
    """Each text's most toxic span, unless a ``known`` one is in it: ``span, margin``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins, worst = model.worst(batch.column("text"))
            new = np.array([bool(s) and not any(k in s for k in known) for s in worst], bool)
            yield pa.RecordBatch.from_arrays([pa.array(worst, pa.string()).filter(pa.array(new)), pa.array(margins[new])], ["span", "margin"])

    return texts.select("text").mapInArrow(find, "span string, margin double").groupBy("span").agg(F.max("margin").alias("margin"))


def _without_near_copies(texts: DataFrame, keys: int = 3) -> DataFrame:
    """One text of each group that shares its smallest shingle hash, for several hash functions."""
    hashes = texts.withColumn("hashes", shingles(F.col("text")))
    smallest = [F.array_min(F.transform("hashes", _hashed_with(seed))) for seed in range(keys)]
    hashes = hashes.select("*", *[F.coalesce(h, "key").alias(f"smallest_{i}") for i, h in enumerate(smallest)]).drop("hashes")
    for i in range(keys):
        first = Window.partitionBy(f"smallest_{i}").orderBy("key")
        hashes = hashes.withColumn("turn", F.row_number().over(first)).where("turn = 1").drop("turn")
    return hashes.select(texts.columns)


def _hashed_with(seed: int):
    return lambda h: F.xxhash64(h, F.lit(seed))


def _sample(documents: DataFrame, labels: DataFrame, most_texts: int) -> DataFrame:
    """``text, toxic, key`` of at most ``most_texts`` different labelled texts.

    Texts are drawn by their hash, which is all that is shuffled. The ids drawn, at most
    ``most_texts``, go to every task, and only their texts are read on.
    """
    text = F.coalesce("text", F.lit(""))
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    drawn = (
        documents.select("doc_id", F.xxhash64(text).alias("key")).join(known, "doc_id")
        .groupBy("key").agg(F.min(F.struct("doc_id", "toxic")).alias("first")).orderBy("key").limit(most_texts)
    )
    drawn = stored(drawn.select("first.*", "key"), "labelled-texts")
    return documents.select("doc_id", text.alias("text")).join(F.broadcast(drawn), "doc_id").drop("doc_id").dropDuplicates(["key"])


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, most_texts: int = 20_000, landmarks: int = 160, significance: float = 6.0
) -> ToxicityModel:
    """Learn from the texts of ``documents`` (``doc_id, text``) that ``labels`` (``doc_id, toxic`` as 0
    or 1) names, of which at most ``most_texts`` are used.

    The spans of one or more words that tell toxic texts apart are the positive examples. Negative
    ones are spans of clean texts, most of them such that an earlier model takes for toxic. The
    machine then judges a text by its most toxic span, and a logistic fit on the same texts turns
    that into a score.
    Rows with a null label and near copies are left out. Without any telling span every text
    gets the share of toxic texts as its score.
    """
    sample = _without_near_copies(_sample(documents, labels, most_texts)).persist()
    try:
        texts, toxic, characters = sample.agg(
            F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum(F.length("text")), F.lit(0))
        ).first()
        share = min(max(toxic / texts if texts else 0.0, 1e-3), 1 - 1e-3)
        constant = ToxicityModel(np.zeros(FEATURES), 0.0, 0.0, float(np.log(share / (1 - share))))
        if not toxic or toxic == texts:
            return constant
        telling = _telling_spans(sample, texts, toxic, max(characters, 1), significance)
        if not telling:
            return constant
        clean = sample.where("toxic = 0")
        # The keys are drawn first, so that no task sends texts which are not.
        last = clean.select("key").orderBy("key").limit(500).agg(F.max("key")).first()[0]
        some = [text for _, text in sorted(clean.where(F.col("key") <= last).select("key", F.substring("text", 1, 2000)).collect())]
        spans, _, _ = text_spans(some)
        drawn = np.random.default_rng(0).permutation(len(spans.start))[:2000]
        common = sorted({s for s in map(spans.text, drawn) if not any(t in s for t in telling)})
        chosen = telling[: landmarks // 2]
        for turn in range(4):
            marks = chosen + common[-(landmarks - len(chosen)) :]
            signs = np.array([1.0] * len(telling) + [-1.0] * len(common))
            weights, bias = _separate(telling + common, signs, marks)
            if turn < 3:
                hard = _worst_spans(clean, ToxicityModel(weights, bias, 1.0, 0.0), telling)
                seen = set(common)
                common += [r.span for r in hard.orderBy(F.col("margin").desc(), "span").limit(1000).collect() if r.span not in seen]
        model = ToxicityModel(weights, bias, 1.0, 0.0)
        scored = sample.select("toxic", model.score(F.col("text")).alias("s")).toPandas()
    finally:
        sample.unpersist()
    x, y = np.log(scored.s / (1 - scored.s)).to_numpy(), scored.toxic.to_numpy(float)
    x = np.stack([x, np.ones(len(x))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (y - p) - 1e-3 * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return ToxicityModel(weights, bias, float(w[0]), float(w[1]))


def remove_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``documents`` without the rows that score ``threshold`` or more; all columns stay."""
    return documents.where(model.score(F.col("text")) < threshold)
