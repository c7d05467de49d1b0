"""Jobs that correct the trips table's past: restated fares, commits taken back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.config import read_table, run_folder
from fleetlake.operators.changes import completed_instants, valid_changes
from fleetlake.operators.corrections import restated_totals, undo_changes
from fleetlake.operators.keyed_table import KeyedTable
from fleetlake.plans.trips import upsert_all
from fleetlake.streaming.ingest import Clock

#: Instant of the fare statement that is restated.
STATEMENT_AT = "20240311000000"
#: Places of the commits to undo, counted from the newest.
FAULTY_COMMITS = (4, 8)


def driver_fare_restatement(spark: SparkSession, tables: str, instant: str = STATEMENT_AT) -> DataFrame:
    """What each driver was credited at ``instant``, and what the same trips credit after later corrections."""
    valid = valid_changes(read_table(spark, tables, "trip_changes"), read_table(spark, tables, "trip_commits"))
    return restated_totals(valid, instant, "driver", "fare").toDF("driver", "trips_then", "fare_then", "trips_now", "fare_now")


def undo_commits(table: KeyedTable, valid: DataFrame, undone: list[str], path: str) -> DataFrame:
    """Commit the corrections that take ``undone`` back to ``table``; they are also stored under ``path``.

    Older as-of reads stay as they were, since nothing stored is rewritten.
    """
    undo_changes(valid, undone, table.spec).write.parquet(path)
    corrections = table.spark.read.parquet(path)
    batch = corrections.drop("action", "restored_change_id", "restored_commit_time")
    table.upsert(batch, Clock().next(table.commits()[-1]), batch_id="undo " + " ".join(undone))
    return corrections


def undo_faulty_commits(spark: SparkSession, tables: str, places: tuple[int, ...] = FAULTY_COMMITS) -> DataFrame:
    """Build the trips table, then take back some of its commits; returns what was corrected."""
    changes, commits = read_table(spark, tables, "trip_changes"), read_table(spark, tables, "trip_commits")
    run, instants = run_folder(spark, "undo-commits"), completed_instants(commits)
    undone = [instants[-p] for p in places if p <= len(instants)]
    table = upsert_all(changes, commits, f"{run}/trips")
    found = undo_commits(table, valid_changes(changes, commits), undone, f"{run}/corrections")
    return found.select("uuid", "partitionpath", "action", "restored_change_id", "restored_commit_time")
