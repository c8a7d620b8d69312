"""Groups of edited copies, held against a comparison of all pairs."""

import random

from tessellate.llm.near_duplicates import find_near_duplicates


def test_copies_near_the_limit(spark):
    draw = random.Random(5)
    original = [f"w{i}" for i in range(90)]  # made up for the test
    texts = []
    for _ in range(70):
        words = list(original)
        for at in draw.sample(range(90), draw.randint(0, 5)):
            words[at] = draw.choice(["red", "green", "blue"])
        texts.append(words)
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    assert len(set(label)) > 1
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    for rounds in (0, 3):  # without pivots, all links come from the pairs that remain
        found = {r.doc_id: r.component_id for r in find_near_duplicates(documents, pivot_rounds=rounds).collect()}
        assert found == dict(enumerate(label))
