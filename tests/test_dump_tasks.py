"""How the lines of a dump are dealt to tasks."""

from tessellate.sources.ratings import CHUNKS_PER_TASK, valid_ratings


def test_tasks_grow_with_the_lines(spark):
    # Made up for the test: two files in which every tenth line is a header.
    rows = [(f * 1000 + n, f"file{f}", n, f"{n // 10}:" if n % 10 == 0 else f"{n},3") for f in (1, 2) for n in range(1000)]
    lines = spark.createDataFrame(rows, "line_id long, src_file string, line_no long, value string")
    found = valid_ratings(lines, chunk_lines=8)
    assert found.rdd.getNumPartitions() >= len(rows) / (8 * CHUNKS_PER_TASK)
    got = {(r.src_file, r.line_no): r.item_id for r in found.collect()}
    assert got == {(f, n): n // 10 for _, f, n, value in rows if not value.endswith(":")}
