"""Fill-in-middle forms against slices of Python strings. All texts here are made up for the test."""

import hashlib
import random

from pyspark.sql import functions as F

from tessellate.llm.fill_in_middle import ChunkSummaries, chunk_ends, fill_in_middle, locate_cuts, restored_text


def _expected(doc_id, text):
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def _texts():
    rng = random.Random(2)
    texts = [None, "", "a", "é", "<P>", "a<S", "a<S>", "<<M><", "𝄞" * 9, "z" * 300_000, "<P" * 200, "long é𝄞 " * 40_000]
    texts += ["".join(rng.choice("aé€𝄞<PSM> \n") for _ in range(rng.randint(0, 60))) for _ in range(300)]
    shared = "".join(rng.choice("abcdé ") for _ in range(20_000))
    return texts + [shared[:k] + rng.choice("xyz") + shared[k:] for k in range(0, 20_000, 1_999)]


def test_forms_equal_slices_and_are_restored(spark):
    texts = _texts()
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n string").repartition(5)
    made = fill_in_middle(df).withColumn("back", restored_text(F.col("output"), F.col("form"))).collect()
    assert len(made) == len(texts)
    for r in made:
        text = texts[r.doc_id] or ""
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == _expected(r.doc_id, text)
        assert r.back == text
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    assert fill_in_middle(df.limit(0)).isEmpty()


def test_marks_are_found_across_chunks():
    for at in range(200, 600):
        data = b"a" * at + b"<S>" + b"b" * 600
        assert locate_cuts(data, (0, 0), ChunkSummaries())[1]
    assert not locate_cuts(b"a<S" * 5_000, (0, 0), ChunkSummaries())[1]


def test_shared_passages_are_cut_alike_and_summed_up_once():
    rng = random.Random(4)
    passage = rng.randbytes(50_000)
    cuts = [set(chunk_ends(start + passage)) for start in (b"", b"x" * 777)]
    assert len(cuts[0] & {c - 777 for c in cuts[1]}) > 0.9 * len(cuts[0])
    small, large = ChunkSummaries(limit=4_096), ChunkSummaries()
    for summaries in (small, large):
        assert locate_cuts(passage, (3, 10**9), summaries) == locate_cuts(passage, (3, 10**9), ChunkSummaries())
    assert small.held <= 4_096 and large.held == len(passage)
