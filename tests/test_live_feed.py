"""Feed results after every batch and after a restart, held against a plain recount."""

from datetime import datetime, timedelta
from fractions import Fraction
from math import floor

from tessellate.streaming import live

SCHEMA = (
    "event_id long, user_id long, item_id long, rating double, rated_at timestamp_ntz, "
    "received_at timestamp_ntz, device string"
)
START = datetime(2020, 3, 1)


def _event(event_id, user, item, rating, rated, received, device="web"):
    at = None if rated is None else START + timedelta(minutes=rated)
    return event_id, user, item, rating, at, START + timedelta(minutes=received), device


# Made up for the test: redeliveries, a late event, re-ratings, nulls and a copy that lands after
# a later one.
BATCHES = [
    [_event(1, 7, 1, 4.0, 0, 10), _event(1, 7, 1, 4.0, 0, 12), _event(2, 7, 2, 3.5, 5, 11),
     _event(3, 8, 1, 5.0, 5, 11), _event(4, None, 1, 5.0, 5, 11), _event(5, 9, 1, 6.0, 5, 11)],
    [_event(6, 7, 1, 1.0, 20, 30, " TV "), _event(2, 7, 2, 3.5, 5, 31), _event(7, 8, 1, 2.0, 1, 32),
     _event(8, 9, 3, None, 1, 32)],
    [_event(9, 8, 1, 3.0, 5, 40), _event(6, 7, 1, 2.0, 20, 29), _event(10, 9, 3, 1.0, None, 41),
     _event(11, 10, 3, 1.5, 2, 41, None)],
]


def _valid(e):
    return None not in e[1:5] and 1 <= e[3] <= 5


def _expected(events):
    first = {}
    for e in sorted(events, key=lambda e: e[5]):
        first.setdefault(e[0], e)
    current = {}
    for e in sorted(filter(_valid, first.values()), key=lambda e: (e[4], e[0])):
        current[e[1], e[2]] = Fraction(e[3])
    users = {}
    for (user, _), rating in current.items():
        users.setdefault(user, []).append(rating)
    return {u: (len(r), floor(10 * sum(r) / len(r))) for u, r in users.items()}


def test_users_and_histogram_are_right_after_each_batch(spark, tmp_path):
    landing, table = str(tmp_path / "landing"), str(tmp_path / "table")
    schema = spark.createDataFrame([], SCHEMA).schema
    assert live.user_histogram(spark, table).isEmpty() and live.user_average(spark, table).isEmpty()
    seen = []
    for batch in BATCHES:
        seen += batch
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(landing)
        live.run_user_stream(spark, landing, schema, table)
        want = _expected(seen)
        assert {r.user_id: (r.n_items, r.bucket) for r in live.user_average(spark, table).collect()} == want
        counts = {}
        for _, bucket in want.values():
            counts[bucket / 10] = counts.get(bucket / 10, 0) + 1
        assert {r.avg_rating: r.n_users for r in live.user_histogram(spark, table).collect()} == counts


def test_events_are_appended_once(spark, tmp_path):
    landing, table = str(tmp_path / "landing"), str(tmp_path / "table")
    schema = spark.createDataFrame([], SCHEMA).schema
    sizes = []
    for batch in BATCHES[:2]:
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(landing)
        live.run_ingest_stream(spark, landing, schema, table)
        sizes.append(live.ingested_events(spark, table, schema).count())
    rows = {r.event_id: r for r in live.ingested_events(spark, table, schema).collect()}
    assert sizes == [3, 5] and set(rows) == {1, 2, 3, 6, 7}
    assert rows[1].received_at == START + timedelta(minutes=10) and rows[6].device == "tv"
    quarantine = spark.read.parquet(f"{table}/quarantine")
    assert sorted(r.event_id for r in quarantine.collect()) == [4, 5, 8]


def test_an_earlier_copy_moves_a_rating_to_another_user(spark, tmp_path):
    # Made up for the test: the same event arrives three times, each copy earlier than the last one
    # and from another user.
    landing, table = str(tmp_path / "landing"), str(tmp_path / "table")
    schema = spark.createDataFrame([], SCHEMA).schema
    seen = []
    for batch in [[_event(1, 7, 1, 4.0, 0, 30), _event(2, 8, 1, 2.0, 0, 30)], [_event(1, 8, 2, 4.0, 0, 20)], [_event(1, 9, 1, 5.0, 0, 10)]]:
        seen += batch
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(landing)
        live.run_user_stream(spark, landing, schema, table)
        want = _expected(seen)
        assert {r.user_id: (r.n_items, r.bucket) for r in live.user_average(spark, table).collect()} == want
        assert sum(r.n_users for r in live.user_histogram(spark, table).collect()) == len(want)


def test_known_events_are_not_appended_again(spark, tmp_path):
    # Made up for the test: redeliveries, also of an event without an id, in later batches.
    landing, table = str(tmp_path / "landing"), str(tmp_path / "table")
    schema = spark.createDataFrame([], SCHEMA).schema
    first = [_event(1, 7, 1, 4.0, 0, 10), _event(None, 7, 2, 3.0, 0, 10)]
    for batch in [first, first, [_event(1, 7, 1, 4.0, 0, 5), _event(2, 7, 1, 4.0, 0, 11)]]:
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(landing)
        live.run_ingest_stream(spark, landing, schema, table)
    rows = live.ingested_events(spark, table, schema).collect()
    assert sorted((r.event_id or 0, r.received_at) for r in rows) == [
        (0, START + timedelta(minutes=10)), (1, START + timedelta(minutes=10)), (2, START + timedelta(minutes=11))
    ]


def test_only_changes_of_events_go_on(spark):
    # Made up for the test: a redelivery, a new event and an earlier copy.
    schema = spark.createDataFrame([], SCHEMA).schema
    known = [_event(1, 7, 1, 4.0, 0, 10), _event(2, 8, 1, 2.0, 0, 10)]
    batch = [_event(1, 7, 1, 4.0, 0, 12), _event(2, 8, 3, 2.0, 0, 9), _event(3, 9, 1, 1.0, 0, 12)]
    found = live.new_copies(spark.createDataFrame(batch, schema), spark.createDataFrame(known, schema)).collect()
    changes = {r.event_id: (r.item_id, r.was_user_id, r.was_item_id) for r in found}
    assert changes == {2: (3, 8, 1), 3: (1, None, None)}
