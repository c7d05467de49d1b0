"""Reads that leave out what they don't need, against the same rows found the long way."""

from pyspark.sql import functions as F

from fleetlake.config import read_table, run_folder
from fleetlake.operators import changes as ch
from fleetlake.operators.files import file_sizes, read_keys, write_by_key, write_sized
from fleetlake.operators.keyed_table import KeyedTable
from fleetlake.plans import trips
from fleetlake.streaming import jobs as stream_jobs


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_increments_read_only_newer_changes(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    increment = trips.incremental_read(spark, folder)
    assert "GreaterThan(commit_time,20240311000000)" in plan_of(increment)
    assert same(increment, trips.snapshot_read(spark, folder).where("_commit_time > '20240311000000'"))


def test_stored_increments_read_only_newer_folders(spark, data_dir):
    table = trips.build_table(spark, f"{data_dir}/sf0.01", "mor")
    begin = table.commits()[-3]
    increment = table.incremental(begin)
    assert same(increment, table.snapshot().where(F.col("_commit_time") > begin))
    assert len(increment.inputFiles()) and table.commits()[0] not in plan_of(increment)


def test_few_keys_are_looked_up_in_few_files(spark):
    path = run_folder(spark, "keys")
    rows = spark.range(200_000).select(F.sha1(F.col("id").cast("string")).alias("key"), "id")
    write_by_key(rows.repartition(8), path, "key")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(1 << 20))
    wanted = rows.where("id in (5, 77)").select("key").union(spark.createDataFrame([("absent",), (None,)], "key string"))
    found = read_keys(spark, path, "key", wanted)
    assert sorted(r.id for r in found.collect()) == [5, 77] and "EqualTo(key," in plan_of(found)
    read = int(found._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value())
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert 0 < read < 200_000
    many = rows.where("id < 500").select("key")
    assert read_keys(spark, path, "key", many).count() == 500 and read_keys(spark, path, "key", many.limit(0)).count() == 0


def test_files_stay_below_twice_the_limit(spark):
    path, limit = run_folder(spark, "sized"), 100_000
    rows = spark.range(120_000).select("id", F.when(F.col("id") > 100_000, F.repeat(F.sha1(F.col("id").cast("string")), 3)).alias("wide"))
    write_sized(rows.coalesce(1), path, limit)
    sizes = file_sizes(spark, path).agg(F.max("bytes"), F.sum("rows"), F.count("*")).first()
    assert sizes[0] <= 2 * limit and sizes[1] == 120_000 and sizes[2] > 5
    write_sized(rows.limit(0), f"{path}-empty", limit)
    assert spark.read.parquet(f"{path}-empty").count() == 0


def test_a_batch_is_tagged_against_live_keys_alone(spark, data_dir):
    folder = f"{data_dir}/odd"
    valid = ch.valid_changes(read_table(spark, folder, "trip_changes"), read_table(spark, folder, "trip_commits"))
    last = valid.agg(F.max("commit_time")).first()[0]
    before = ch.snapshot(valid.where(F.col("commit_time") < last)).select(*ch.TRIPS.record)
    batch = ch.precombine(valid.where(F.col("commit_time") == last))
    columns = ["uuid", "partitionpath", "kind"]
    assert same(ch.tag_batch(batch, before).select(columns), trips.tag_changes(spark, folder).where(F.col("commit_time") == last).select(columns))


def test_four_commits_keep_winners_only(spark):
    def change(i, op, key):
        return (op, i, key, "p", i, *[None] * 7)

    columns = "op string, change_id long, uuid string, partitionpath string, ts long, rider string, driver string, fare double, begin_lat double, begin_lon double, end_lat double, end_lon double"
    table = KeyedTable(spark, run_folder(spark, "retained"), ch.TRIPS, "mor")
    first = [change(1, "upsert", "a"), change(2, "upsert", "a"), change(3, "upsert", "b"), change(4, "delete", "c")]
    for n, batch in enumerate([first, *[[change(10 + i, "upsert", "a")] for i in range(3)]]):
        table.upsert(spark.createDataFrame(batch, columns), f"2024010100000{n}")
    table.retain(4)
    assert sorted(r.change_id for r in trips._kept_changes(table).collect()) == [2, 3, 10, 11, 12]


def test_batches_are_counted_without_identities(spark, data_dir):
    for folder in (f"{data_dir}/sf0.001", f"{data_dir}/odd"):
        messages = read_table(spark, folder, "messages")
        expected = (messages.count(), messages.select("topic", "partition", "offset").distinct().count())
        assert tuple(stream_jobs.batch_count(spark, folder).first()) == expected
