"""Streaming jobs over hand-made landing folders, run, stopped and resumed."""

import os

from tessellate.streaming import graph as graph_stream

LINK_SCHEMA = "line_id long, src_file string, value string"


def test_component_stream_merges_across_batches_and_keeps_untouched_labels(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    batches = [["2,1", "4,3", "5"], ["3,2", "7,8"], ["9", "6,5", "8,10"]]
    schema = spark.createDataFrame([], LINK_SCHEMA).schema
    line_id = 0
    for k, batch in enumerate(batches):
        rows = []
        for value in batch:
            rows.append((line_id, f"part{k}.csv", value))
            line_id += 1
        spark.createDataFrame(rows, LINK_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        graph_stream.run_components_stream(spark, landing, schema, state)
    labels = {r.id: r.label for r in graph_stream.latest_labels(spark, state).collect()}
    assert labels == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 5, 7: 7, 8: 7, 10: 7, 9: 9}
    versions = sorted(os.listdir(tmp_path / "state" / "labels"))
    assert len([v for v in versions if v.startswith("batch_id=")]) == 3
