"""The corpus operators against brute-force versions, round trips and held-out rows.

All texts here are made up for the tests.
"""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessellate.llm import chat, decontamination, fingerprints, language, line_dedup, main_text, mixing, near_duplicates, range_coder, toxicity

DOCS = "doc_id long, text string, lang string, source string"
WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "i", "o", "u", "an", "el", "ir")]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def labelled(spark, rows):
    """Documents and their labels from pairs of text and label."""
    both = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, toxic int")
    return both.select("doc_id", "text"), both.select("doc_id", "toxic")


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 60)
    near = base.replace(base.split()[30], "changed", 1)
    rows = [(1, base), (2, base), (3, near), (4, prose(2, 80)), (5, None), (6, ""), (7, "one two"), (8, "ONE two"), (9, prose(3, 20_000)), (9, prose(3, 20_000)), (10, " \n\t ")]
    return spark.createDataFrame([(i, t, None, "ab"[i % 2] if i != 4 else None) for i, t in rows], DOCS)


def test_benchmark_passages_are_found_whole(spark, docs):
    passage = " ".join(prose(2, 80).split()[20:35]).upper()
    items = spark.createDataFrame([(1, passage), (2, "one TWO"), (3, None), (4, ""), (2, "one TWO")], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.find_contamination(docs, items).collect()}
    assert got[4][1:] == (15, ["1"]) and got[7] == (2, 2, ["2"]) and got[8] == (2, 2, ["2"])
    assert got[5] == got[6] == got[10] == (0, 0, []) and got[1][1] == 0
    assert {r.doc_id for r in decontamination.remove_contaminated(docs, items).collect()} == {1, 2, 3, 5, 6, 9, 10}
    assert decontamination.find_contamination(docs, items.limit(0)).where("n_hit > 0").isEmpty()
    assert decontamination.find_contamination(docs.limit(0), items).isEmpty()


def test_near_duplicates_form_groups(docs):
    got = {r.doc_id: r.component_id for r in near_duplicates.find_near_duplicates(docs).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, 10: 10}
    kept = near_duplicates.keep_one_each(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6, 7, 9, 10] and kept.columns == docs.columns


def test_sources_come_near_their_targets(spark):
    rng = random.Random(5)
    rows = [(i, prose(i, rng.randint(1, 60)), None, rng.choice(["a", "b", "c", None])) for i in range(400)]
    found = mixing.mix_sources(spark.createDataFrame(rows, DOCS)).collect()
    assert all(r.size == len(rows[r.doc_id][1].split()) and r.taken in (0, r.size, 2 * r.size) for r in found)
    for source in ("a", "b", "c", None):
        own = [r for r in found if rows[r.doc_id][3] == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2
    assert mixing.mix_sources(spark.createDataFrame([], DOCS)).isEmpty()


def test_fingerprints_follow_the_text():
    a, b = prose(1, 400), prose(2, 400)
    fa, fb, mixed, short, again, none = fingerprints.fingerprint_texts([a, b, a[:1000] + b[:600], "hi", "hi", None])
    assert fa == fingerprints.fingerprint_texts(["x", a])[1] and short == again and none == ""
    assert fingerprints.likeness_of(fa, fa) == 1 and fingerprints.likeness_of(fa, none) == 0
    assert fingerprints.likeness_of(fa, mixed) > 0.3 > 0.1 > fingerprints.likeness_of(fa, fb)


def test_insertions_leave_fingerprints_alike():
    words = prose(1, 600).split()
    for times in (1, 9):
        edited = list(words)
        for i in range(times, 0, -1):
            edited.insert(i * len(words) // (times + 1), "inserted")
        a, b = fingerprints.fingerprint_texts([" ".join(words), " ".join(edited)])
        assert fingerprints.likeness_of(a, b) > 0.8


def test_passage_shared_by_long_texts_leaves_a_trace():
    shared = prose(7, 300)
    long = [f"{prose(i, 20_000)} {shared} {prose(i + 10, 20_000)}" for i in (1, 2)]
    a, b, c = fingerprints.fingerprint_texts([*long, prose(3, 40_000)])
    assert fingerprints.likeness_of(a, b) > 0.003 > fingerprints.likeness_of(a, c)


def test_only_lines_that_stay_remove_others(spark):
    words = "a b c d e f g h i j".split()
    chain = [" ".join(["X"] * n + words[n:]) for n in range(6)]  # each one word from the one before
    docs = spark.createDataFrame(list(enumerate([*chain, chain[1]])), "doc_id long, text string")
    got = {r.doc_id: r.kept_doc_id for r in line_dedup.find_repeated_lines(docs).collect()}
    assert got == {1: 0, 3: 2, 5: 4, 6: 0}


def test_repeated_lines(spark):
    line = "a b c d e f g h i j"
    rows = [(1, f"{line}\n\nshort"), (2, f"{line} k\nshort\nnew"), (3, "a b X d e f g h i j"), (4, "a b c e f g h i Y j"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.line_no): (r.kept_doc_id, r.kept_line_no, r.edited) for r in line_dedup.find_repeated_lines(docs).collect()}
    assert got == {(2, 0): (1, 0, True), (2, 1): (1, 2, False), (3, 0): (1, 0, True)}
    assert {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}[2] == "new"


def test_chat_round_trip(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(["<", "s>", "/", "\\", "INST]", "[", "ä", "</s>", "\n"]) for _ in range(15)) for _ in range(200)]
    rows = [(i // 7, i % 7, rng.choice(["user", "assistant", "a\nb\\"]), t) for i, t in enumerate(texts)]
    out = chat.format_conversations(spark.createDataFrame(rows + [(99, None, None, None)], "conv_id long, turn long, role string, text string"))
    pieces = sorted(out.collect(), key=lambda r: r.piece)
    back = [(r.conv_id, *t) for r in pieces for t in chat.parse_text(r.text)]
    assert back == [(c, role, t) for c, _, role, t in rows] + [(99, "", "")]
    assert [t for r in pieces for t in chat.loss_texts(r.text, r.loss_starts, r.loss_lengths)] == [t for _, _, r, t in rows if r == "assistant"]


@pytest.mark.parametrize("n", [0, 1, 17, 8192, 8193, 30_000])
def test_range_coder_round_trip(n):
    rng = np.random.default_rng(n)
    for ids in (rng.integers(0, 1 << 18, n), rng.integers(0, 3, n), np.zeros(n, np.int64)):
        coded = range_coder.encode(ids)
        assert (range_coder.decode(coded, n) == ids).all()
    if n:
        with pytest.raises(ValueError, match="damaged"):
            range_coder.decode([coded[0][:-1] + bytes([coded[0][-1] ^ 1]), *coded[1:]], n)


def test_toxic_words_are_learned(spark):
    rng = random.Random(8)
    insults = ["wretchling", "muckbrain"]  # made up
    def row(i):
        words = prose(i, 30).split()
        toxic = i % 5 == 0
        if toxic:
            words[rng.randrange(30)] = rng.choice(insults)
        return " ".join(words), int(toxic)
    model = toxicity.fit_toxicity(*labelled(spark, [row(i) for i in range(1, 601)]))
    held_out = [row(i) for i in range(1001, 1201)]
    scores = spark.createDataFrame([(t,) for t, _ in held_out] + [(None,), ("",)], "text string").select(model.score(F.col("text"))).collect()
    assert [int(s[0] >= 0.5) for s in scores] == [y for _, y in held_out] + [0, 0]
    assert (model.margins(pa.array(["so w r e t c h l i n g", "a mu.ckb.rain"])) > model.margins(pa.array([prose(5, 30)]))).all()


def held_out_errors(spark, insults, words_of, join):
    """Wrong scores for unseen texts, every fifth of which holds an insult among other words."""
    rng = random.Random(4)

    def row(i):
        words = words_of(i)
        if i % 5 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        return join.join(words), int(i % 5 == 0)

    model = toxicity.fit_toxicity(*labelled(spark, [row(i) for i in range(1, 601)]))
    unseen = [row(i) for i in range(1001, 1201)]
    return sum((p >= 0) != y for p, (_, y) in zip(model.slope * model.margins(pa.array([t for t, _ in unseen])) + model.offset, unseen))


def test_insults_of_ordinary_words_are_learned(spark):
    def words_of(i):  # made up; each word of the insult stands in clean texts as well
        words = prose(i, 40).split()
        for w in ("waste", "of", "space"):
            words.insert(random.Random(f"{i}{w}").randrange(40), w)
        return words
    assert held_out_errors(spark, ["waste of space"], words_of, " ") <= 4


def test_insults_without_spaces_are_learned(spark):
    letters = [chr(0x4E00 + 7 * i) for i in range(300)]  # made-up text
    assert held_out_errors(spark, [letters[5] + letters[90]], lambda i: random.Random(i).choices(letters, k=60), "") <= 4


def test_insults_in_other_alphabets_are_learned(spark):
    # Made-up words; code points of the insult and of a frequent clean word are equal modulo 3.
    cyrillic = str.maketrans("abdefgiklmnoprstu", "абдефгиклмнопрсту")
    insult = "дурила"
    clean = "".join(chr(ord(c) + 3) for c in insult)
    assert held_out_errors(spark, [insult], lambda i: [*prose(i, 30).translate(cyrillic).split(), clean], " ") <= 4


def test_main_text_of_unseen_pages(spark):
    def page(i):
        lines = [prose(100 * i + j, 5 + 7 * j) for j in range(3)]
        body = "".join(f"<p>{x[:9]}<b>{x[9:]}</b> &amp;\n</p>" for x in lines)
        return f"<html><head><title>t</title><body><nav><a href=x>{prose(i, 2)}</a></nav><article>{body}</article><div class=comments><p>{prose(-i, 9)}</p></div>", "\n".join(f"{x} &" for x in lines)
    model = main_text.fit_main_text(spark.createDataFrame([page(i) for i in range(1, 40)], "html string, main_text string"))
    unseen = [page(i) for i in range(50, 60)]
    got = spark.createDataFrame([(h,) for h, _ in unseen] + [(None,), ("<script>x</script>",)], "html string").select(model.extract(F.col("html"))).collect()
    assert [r[0] for r in got] == [t for _, t in unseen] + ["", ""]


def test_head_without_its_end_and_formulas():
    def texts(html):
        return [b.text for b in main_text.text_blocks(html)]
    assert texts("<head><title>t</title><noscript><img src=x></noscript><meta name=a><p>one<p>two") == ["one", "two"]
    assert texts("<html><head><title>t</title>\n words <b>here</b>") == ["words here"]
    assert texts("<head><template><p>x</p></template><title>t</title></head><body><p>one") == ["one"]
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x=2</annotation></semantics></math>"
    assert texts(f"<article><p>If {formula} holds</p></article>") == ["If x=2 holds"]


def test_every_language_is_learned_from_different_texts(spark):
    common = [prose(i, 8) for i in range(5)]
    rare = {f"r{i}": prose(90 + i, 8) for i in range(5)}
    rows = [(t, "aa") for t in common * 100] + [(t, lang) for lang, t in rare.items()]
    languages, table = language.fit_texts(spark.createDataFrame(rows, "text string, lang string"), most_texts=50)
    assert languages == ["aa", *rare]
    assert set(np.flatnonzero(table[0] > table[0].min())) == {g for t in common for g in language._trigrams(t)}


def test_words_are_split_at_ascii_space_only():
    assert re.findall(mixing.BETWEEN_WORDS, "a b c") == [" "]
