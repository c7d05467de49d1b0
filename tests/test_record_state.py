"""States of records in buckets: tags of single batches and totals that follow commits."""

import pytest
from pyspark.sql import functions as F

from fleetlake.config import read_table, run_folder
from fleetlake.operators import changes as ch
from fleetlake.operators.increments import PartitionTotals
from fleetlake.operators.record_state import RecordState
from fleetlake.plans import trips

COLUMNS = "commit_time string, op string, change_id long, uuid string, partitionpath string, ts long, fare double"


@pytest.fixture
def place(spark):
    path = run_folder(spark, "states")
    yield f"states_{path[-12:]}", path


def test_batches_are_tagged_without_moving_the_stored_states(spark, data_dir, place):
    folder = f"{data_dir}/odd"
    commits = read_table(spark, folder, "trip_commits")
    valid = ch.valid_changes(read_table(spark, folder, "trip_changes"), commits)
    instants = ch.completed_instants(commits)
    states = RecordState(spark, *place, buckets=8)
    states.add(valid.where(F.col("commit_time") < instants[-3]))
    found = []
    for instant in instants[-3:]:
        batch = ch.precombine(valid.where(F.col("commit_time") == instant))
        found += states.tagged(batch, instant).select("commit_time", "uuid", "partitionpath", "kind").collect()
        states.add(batch)
    expected = trips.tag_changes(spark, folder).where(F.col("commit_time") >= instants[-3]).collect()
    assert sorted(map(str, found)) == sorted(map(str, expected)) and expected


def test_only_the_batch_is_shuffled(spark, place, capsys):
    rows = [("1", "upsert", i, f"u{i}", None if i % 5 == 0 else "p", i, 1.0) for i in range(50)]
    states = RecordState(spark, *place, buckets=8)
    states.add(spark.createDataFrame(rows, COLUMNS))
    adaptive, limit = (spark.conf.get(f"spark.sql.{k}") for k in ("adaptive.enabled", "autoBroadcastJoinThreshold"))
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        states.before(spark.createDataFrame(rows[:3], COLUMNS), "2").explain()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan


def test_totals_follow_moves_deletes_and_replays(spark, place):
    name, path = place
    changes = spark.createDataFrame([
        ("1", "upsert", 1, "a", "x", 1, 1.1), ("1", "upsert", 2, "a", "x", 2, 2.2), ("1", "upsert", 3, "b", None, 1, None),
        ("2", "upsert", 4, "a", "x", 1, 5.0), ("2", "delete", 5, "never", "x", 1, None), ("2", "upsert", 6, "c", "y", 1, 0.1),
        ("3", "delete", 7, "a", "x", 1, None), ("3", "delete", 8, "b", None, 1, None), ("3", "delete", 9, "c", "y", 1, None),
        ("4", "upsert", 10, "b", None, 1, 3.3), ("4", "upsert", 10, "b", None, 1, 3.3),
    ], COLUMNS)
    totals = PartitionTotals(spark, path, name, buckets=4)
    read = lambda: {tuple(r) for r in totals.read().collect()}
    assert totals.consume(changes, "1") and read() == {("x", 1, 2.2), (None, 1, None)}
    # A run that stopped after it had stored the states, but not the totals, is repeated.
    totals.records.add(changes.where("commit_time = '2'"))
    assert totals.consume(changes, "2") and read() == {("x", 1, 5.0), (None, 1, None), ("y", 1, 0.1)}
    assert not totals.consume(changes, "2") and not totals.consume(changes, "1")
    assert totals.consume(changes, "3") and read() == set()
    assert not totals.consume(changes, "3")
    assert totals.consume(changes, "4") and read() == {(None, 1, 3.3)}
