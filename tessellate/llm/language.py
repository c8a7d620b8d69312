"""The language of web pages, from their text and from what surrounds it."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tessellate.llm.text import stored

BUCKETS = 1 << 15
MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&[#\w]+;"
DECLARED = r"(?is)<html[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})"


def _trigrams(text: str) -> np.ndarray:
    """Hashed runs of three letters or spaces, in lower case."""
    letters = "".join(c if c.isalpha() else " " for c in text.lower())
    points = np.frombuffer(f" {' '.join(letters.split())} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if len(points) < 3:
        return np.empty(0, np.int64)
    mixed = (points[:-2] * np.uint64(961) + points[1:-1]) * np.uint64(961) + points[2:]
    return ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)).astype(np.int64)


def _trigram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
            counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            counts[lang] += np.bincount(_trigrams(text.as_py()), minlength=BUCKETS)
    for lang, found in counts.items():
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(some), pa.string()), pa.array(some), pa.array(found[some])], ["lang", "bucket", "times"])


def fit_texts(labelled: DataFrame, most_texts: int = 5_000) -> tuple[list[str], np.ndarray]:
    """Languages and the log-likelihood of each trigram in them.

    ``labelled`` has ``text, lang``. Of a language with more than ``most_texts`` different texts
    about so many are used, chosen by hash; of others all. Copies count once. Rows with a null are
    left out.
    """
    texts = labelled.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("text").alias("key"))
    sizes = texts.select("key", "lang").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))
    steps = 1 << 30
    chosen = texts.join(F.broadcast(sizes), "lang").where(F.pmod("key", F.lit(steps)) * F.col("texts") < F.lit(most_texts * steps))
    found = chosen.dropDuplicates(["key", "lang"]).select("text", "lang").mapInArrow(_trigram_counts, "lang string, bucket long, times long")
    sums = found.groupBy("lang", "bucket").agg(F.sum("times").alias("times")).toPandas()
    counts: dict[str, np.ndarray] = {}
    for lang, own in sums.groupby("lang"):
        counts[lang] = np.full(BUCKETS, 0.1)
        counts[lang][own.bucket.to_numpy(np.int64)] += own.times.to_numpy(float)
    languages = sorted(counts)
    table = np.stack([np.log(counts[x] / counts[x].sum()) for x in languages]) if languages else np.zeros((0, BUCKETS))
    return languages, table


def _text_evidence(table: np.ndarray, most_weight: float) -> Column:
    """Per text the log-likelihood of each language, less that of the likeliest.

    Neighbouring trigrams tell nearly the same, so a text counts as ``most_weight`` of them at most.
    """
    def scores(texts: pa.Array) -> pa.Array:
        found = np.zeros((len(texts), len(table)))
        for i, text in enumerate(texts):
            grams = _trigrams(text.as_py() or "")
            if len(grams):
                found[i] = table[:, grams].mean(axis=1) * min(len(grams), most_weight)
        found -= found.max(axis=1, keepdims=True)
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(table)
        return pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))

    return F.arrow_udf(scores, ArrayType(DoubleType()))


def identify_languages(
    pages: DataFrame, labelled: DataFrame, host_pages: float = 10.0, suffix_pages: float = 50.0, most_weight: float = 60.0
) -> DataFrame:
    """The likeliest language of each page: ``page_id, url, lang, probability``.

    ``pages`` has ``page_id, url, html``; ``labelled`` has ``text, lang`` to learn from. The
    posterior multiplies the likelihood of the page's text, that of the language its markup declares
    and the host's prior. The latter two come from sums of the text's own posteriors over all pages:
    a host's languages, smoothed by those of its address suffix as if it had ``host_pages`` more
    pages, and these by those of all pages in the same way. So a declaration counts as much as it
    agrees with texts elsewhere. Nulls count as empty: a page without text, declaration and host gets
    the most frequent language. Repeated pages are separate rows. Without labelled texts ``lang``
    is null. An empty ``pages`` gives no rows.
    """
    languages, table = fit_texts(labelled)
    if not languages:
        return pages.select("page_id", "url", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"))
    html = F.coalesce("html", F.lit(""))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]+)", 1))
    evidence = stored(
        pages.select(
            "page_id", "url", host.alias("host"), F.substring_index(host, ".", -1).alias("suffix"),
            F.lower(F.regexp_extract(html, DECLARED, 1)).alias("declared"),
            _text_evidence(table, most_weight)(F.regexp_replace(html, MARKUP, " ")).alias("text"),
        ),
        "language-evidence",
    )
    n = range(len(languages))
    weight = F.transform("text", lambda x: F.exp(x))
    total = F.aggregate(weight, F.lit(0.0), lambda a, x: a + x)
    soft = evidence.select("host", "suffix", "declared", F.transform(weight, lambda x: x / total).alias("p"))

    def sums(*keys: str) -> DataFrame:
        return soft.groupBy(*keys).agg(F.array(*[F.sum(F.get("p", F.lit(i))) for i in n]).alias("sums"))

    def smoothed(own: Column, parent: Column, pages_more: float) -> Column:
        size = F.aggregate(own, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(own, parent, lambda x, p: (x + pages_more * p) / (size + pages_more))

    everywhere = [x or 0.0 for x in sums().first().sums]  # null for an empty table
    overall = F.array(*[F.lit((x + 1.0) / (sum(everywhere) + len(languages))) for x in everywhere])
    suffixes = sums("suffix").select("suffix", smoothed(F.col("sums"), overall, suffix_pages).alias("parent"))
    hosts = stored(
        sums("host", "suffix").join(suffixes, "suffix").select("host", smoothed(F.col("sums"), F.col("parent"), host_pages).alias("prior")),
        "host-languages",
    )
    # How likely each language's pages carry a declaration, one of its own pages assumed without.
    declared = stored(
        sums("declared").select(
            "declared", F.array(*[(F.get("sums", F.lit(i)) + 0.1) / (everywhere[i] + 1.0) for i in n]).alias("declares")
        ),
        "declared-languages",
    )
    fused = evidence.join(hosts, "host", "left").join(declared, "declared", "left")
    scores = reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x + F.log(y)), [F.col("prior"), F.col("declares")], F.col("text"))
    fused = fused.select("page_id", "url", scores.alias("scores")).withColumn("best", F.array_max("scores"))
    spread = F.aggregate("scores", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("best")))
    names = F.array(*map(F.lit, languages))
    return fused.select(
        "page_id", "url", F.get(names, (F.array_position("scores", F.col("best")) - 1).cast("int")).alias("lang"),
        (1.0 / spread).alias("probability"),
    )
