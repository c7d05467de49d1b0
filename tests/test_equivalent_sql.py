"""Trip reads compared with their equivalent SQL run in DuckDB over the same tables."""

import duckdb
import pytest

from fleetlake.plans import trips
from tests.model import norm


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(trips.EQUIVALENT_SQL))
def test_matches_duckdb(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    con = duckdb.connect()
    for t in ("trip_changes", "trip_commits"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    want = norm([tuple(r) for r in con.sql(trips.EQUIVALENT_SQL[name]).fetchall()])
    got = norm([tuple(r) for r in getattr(trips, name)(spark, path).collect()])
    assert got == want
