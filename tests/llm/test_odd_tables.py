"""Every operator on documents keeps columns of any name, and takes empty tables."""

import pytest
from pyspark.sql import functions as F

from tessellate.llm import decontamination, fill_in_middle, language, line_dedup, mixing, near_duplicates, quality, toxicity

NAMES = ["_id", "_key", "_rows", "_copies", "_gone", "row", "turn", "copies", "stratum", "a.b", "with `tick"]


@pytest.fixture(scope="module")
def docs(spark):
    # Texts made up for the test; the third repeats the first, as does the whole second row.
    rows = [(1, "one two three four five six seven eight\nlast", "s"), (1, "one two three four five six seven eight\nlast", "s"),
            (2, "one two three four five six seven eight\nlast", "t"), (3, None, None), (None, "alone", "s")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return df.select("*", *[F.lit(i).alias(name) for i, name in enumerate(NAMES)], F.lit("en").alias("lang"))


def _kept(df, docs):
    assert df.columns == docs.columns
    return sorted((r.doc_id or 0, r.text or "") for r in df.collect())


def test_columns_of_any_name_stay(spark, docs):
    first = "one two three four five six seven eight\nlast"
    items = docs.where("doc_id = 2").select(F.lit(1).alias("item_id"), F.lit("alone").alias("text"))
    assert _kept(near_duplicates.keep_one_each(docs), docs) == [(0, "alone"), (1, first), (3, "")]
    assert _kept(decontamination.remove_contaminated(docs, items), docs) == [(1, first), (1, first), (2, first), (3, "")]
    assert _kept(line_dedup.remove_repeated_lines(docs.where("doc_id > 1 or doc_id is null"), 3), docs) == [(0, "alone"), (2, first), (3, "")]
    assert {r[0] for r in _kept(mixing.mixed_documents(docs), docs)} <= {0, 1, 2}
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", F.lit(0).alias("toxic")))
    assert len(_kept(toxicity.remove_toxic(docs, model), docs)) == 5


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.limit(0)
    for found in (
        near_duplicates.keep_one_each(none), mixing.mixed_documents(none), line_dedup.remove_repeated_lines(none),
        decontamination.remove_contaminated(none, docs.select(F.lit(1).alias("item_id"), "text")), fill_in_middle.fill_in_middle(none),
        quality.judge_quality(none, docs.select("doc_id", F.lit(1).alias("quality"))),
    ):
        assert found.isEmpty()
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert language.identify_languages(pages, docs).isEmpty() and language.identify_languages(pages, none).isEmpty()
