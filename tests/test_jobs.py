"""Whole jobs: text layouts on clean hand-made tables, and failures on dirty ones."""

import os

import pytest
from pyspark.errors import PySparkException

from tessellate.operators.ratings import user_average
from tessellate.plans import graph, matrix, ratings
from tessellate.sources.ratings import parse_permissive


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture()
def clean_tables(spark, tmp_path):
    folder = str(tmp_path)
    # A rating dump made up for the test: means 13/3, 3, 7/2 and 3.
    lines = ["71:", "501,5,2020-05-01", "501,4,2020-05-02", "502,3,2020-05-03", "503,2,2020-05-04", "72:", "501,4,2020-06-01",
             "503,5,2020-06-02", "504,3,2020-06-03"]
    _write(spark, folder, "rating_lines", [(i, "d.txt", i + 1, v) for i, v in enumerate(lines)],
           "line_id long, src_file string, line_no long, value string")
    adjacency = ["2,7", "7,2,11", "11,7", "5,8", "8,5,4", "4,8", "20,21", "21,20"]
    _write(spark, folder, "link_lines", [(i, "g.csv", v) for i, v in enumerate(adjacency)], "line_id long, src_file string, value string")
    cells = [(0, "M", "0,0,1.5"), (1, "M", "3,2,7.25"), (2, "N", "0,0,2.125"), (3, "N", "1,1,0.5")]
    _write(spark, folder, "cell_lines", cells, "line_id long, matrix string, value string")
    return folder


def test_histogram_text_jobs(spark, clean_tables, tmp_path):
    out = str(tmp_path / "hist")
    got = sorted(tuple(r) for r in ratings.ratings_histogram_lenient(spark, clean_tables, out).collect())
    assert got == [(3.0, 2), (3.5, 1), (4.3, 1)]
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part"))
    assert text == "3.0 2\n3.5 1\n4.3 1\n"
    two = sorted(tuple(r) for r in ratings.ratings_histogram_two_stage(spark, clean_tables, str(tmp_path / "two")).collect())
    assert two == got
    strict = sorted(tuple(r) for r in ratings.ratings_histogram_strict(spark, clean_tables).collect())
    assert strict == got


def test_graph_text_jobs(spark, clean_tables, tmp_path):
    sizes = sorted(tuple(r) for r in graph.label_groups_inherit(spark, clean_tables, str(tmp_path / "g")).collect())
    assert sizes == [(2, 3), (4, 3), (20, 2)]
    assert sorted(tuple(r) for r in graph.label_groups_zero_fill(spark, clean_tables, str(tmp_path / "z")).collect()) == sizes
    assert sorted(tuple(r) for r in graph.label_groups_by_line(spark, clean_tables, str(tmp_path / "l")).collect()) == sizes
    rounds = [os.path.basename(p) for p in sorted(os.listdir(tmp_path / "g" / "state"))]
    assert rounds == [f"round={r}" for r in range(1, 6)]


def test_matrix_text_jobs(spark, clean_tables, tmp_path):
    out = str(tmp_path / "m")
    blocks = matrix.matrix_sum_tab_text(spark, clean_tables, out).collect()
    assert len(blocks) == 1 and blocks[0].data[0] == pytest.approx(3.625)
    text = "".join(open(os.path.join(out, "text", f)).read() for f in sorted(os.listdir(os.path.join(out, "text"))) if f.startswith("part"))
    lines = text.split("\n")
    assert lines[0] == "0\t0\t" and len(lines) == 103 and lines[101] == ""
    assert lines[1].startswith("\t3.625\t0.000") and lines[2].startswith("\t0.000\t0.500")
    tuple_out = str(tmp_path / "t")
    matrix.matrix_sum_tuple_text(spark, clean_tables, tuple_out)
    text = "".join(open(os.path.join(tuple_out, "text", f)).read() for f in os.listdir(os.path.join(tuple_out, "text")) if f.startswith("part"))
    assert text.startswith("((0,0),\n") and text.endswith(")\n")


@pytest.mark.parametrize(
    "job",
    [ratings.ratings_read_strict, ratings.ratings_histogram_two_stage, graph.label_groups_inherit, matrix.matrix_sum_tab_text],
)
def test_strict_jobs_fail_on_the_dirty_tables(spark, sf001, job):
    with pytest.raises(PySparkException, match="unparsable"):
        job(spark, sf001).collect()


@pytest.mark.parametrize(
    "job, table, line",
    [
        (ratings.ratings_read_strict, "rating_lines", "1\r,4"),
        (ratings.ratings_histogram_strict, "rating_lines", "1\r,4"),
        (ratings.ratings_histogram_two_stage, "rating_lines", "1,4\r"),
        (graph.label_groups_inherit, "link_lines", "1,2\r"),
        (matrix.matrix_sum_tab_text, "cell_lines", "1\r,2,3.5"),
        (matrix.matrix_sum_tab_text, "cell_lines", "1,2,Infinity"),
    ],
)
def test_one_bad_line_fails_a_strict_job(spark, clean_tables, tmp_path, job, table, line):
    rows = {
        "rating_lines": ([(0, "d.txt", 1, "71:"), (1, "d.txt", 2, line)], "line_id long, src_file string, line_no long, value string"),
        "link_lines": ([(0, "g.csv", "1,2"), (1, "g.csv", line)], "line_id long, src_file string, value string"),
        "cell_lines": ([(0, "M", "0,0,1.5"), (1, "M", line)], "line_id long, matrix string, value string"),
    }[table]
    _write(spark, clean_tables, table, *rows)
    with pytest.raises(PySparkException, match="unparsable"):
        job(spark, clean_tables).collect()
