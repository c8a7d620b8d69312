"""Quality rules against plain Python, and their bound against exact binomial sums.

All texts here are made up for the test.
"""

import math
import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tessellate.llm.quality import CUTOFFS, chance_of_so_few, choose_cutoffs, judge_quality, text_signals


def _signals(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_signals_equal_a_plain_count(spark):
    rng = random.Random(6)
    texts = [None, "", " \n\t\r ", "a", "a a a", "a a a a", "x\ny\nx\n\n \nx", "é|ü b <b>\x0bc\x1cd", "one two three " * 50, "one two three four " * 2]
    texts += ["".join(rng.choice(["a", "b", " ", " ", "\n", "%", "é", "\t"]) for _ in range(rng.randint(1, 90))) for _ in range(150)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", text_signals(F.col("text")).alias("s"))
    for r in rows.collect():
        got = (r.s.words.n_words, r.s.word_chars, r.s.n_symbols, r.s.lines.n_dup_lines, r.s.words.n_repeat_words)
        assert got == _signals(texts[r.id]), texts[r.id]


def test_chance_equals_the_exact_sum(spark):
    cases = [(0, 1), (0, 90), (3, 200), (9, 200), (10, 200), (21, 1000), (400, 10_000), (0, 0)]
    df = spark.createDataFrame(cases, "k long, n long").select("k", "n", chance_of_so_few(F.col("k"), F.col("n"), 0.05).alias("p"))
    for k, n, p in df.collect():
        rate = Fraction(1, 20)
        exact = 1 if k >= n * rate else float(sum(math.comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k + 1)))
        assert p == pytest.approx(exact, rel=1e-9)


def test_cutoffs_lose_few_good_documents(spark):
    rng = random.Random(1)
    rows = []
    for stratum, good_noise in (("clean", 0.3), ("noisy", 3.5), (None, 0.3)):
        rows += [(stratum, rng.random() * good_noise, True) for _ in range(600)] + [(stratum, 1 + rng.random() * 4, False) for _ in range(100)]
    rows += [("few", 0.0, True)] * 20 + [("few", 9.0, False)] * 20
    got = {r.stratum: r for r in choose_cutoffs(spark.createDataFrame(rows, "stratum string, noise double, good boolean")).collect()}
    assert "few" not in got and got["clean"].n_bad_found == got[None].n_bad_found == 100
    assert got["clean"].cutoff == 1.0 and got["noisy"].cutoff >= 3 and set(r.cutoff for r in got.values()) <= set(CUTOFFS)
    assert all(r.n_good_lost < 0.05 * r.n_good for r in got.values())


def test_documents_are_judged_by_group(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abdeglmnorst") for _ in range(6))
    text = lambda end="": " ".join(word() + end for _ in range(70))
    docs = [(i, text("%%" if i % 4 == 0 else ""), "en", "x") for i in range(800)]
    docs += [(1000, None, None, "x"), (1001, "a b", "en", "x"), (1002, text("%%"), "xx", "x"), (1, docs[1][1], "en", "x")]
    documents = spark.createDataFrame(docs, "doc_id long, text string, lang string, noise string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(400)] + [(500, None, 0)], "doc_id long, quality int, toxic int")
    got = judge_quality(documents, labels).collect()
    assert len(got) == len(docs)
    assert {r.doc_id for r in got if not r.kept} == set(range(0, 800, 4)) | {1000, 1001}
    assert all(r.kept != r.base_failed for r in judge_quality(documents, labels.limit(0)).collect())
    assert judge_quality(documents.limit(0), labels).isEmpty()
