"""Route tables with business keys, typed reads and SQL, and compaction figures, against plain Python."""

from collections import defaultdict

import pytest

from fleetlake.plans import trips
from fleetlake.streaming import jobs
from tests.model import Messages, Trips, kind, load, merged, norm, parse, payloads, text

HOSTED = {"pack_system-snapshot_some_query2": (), "pack_system-snapshot_some_query3": (),
          "pack_system-snapshot_some_query4": ("name", "arch")}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def rows(df):
    return norm([tuple(r) for r in df.collect()])


def test_one_current_row_per_business_key(spark, folder):
    m, best = Messages(folder), {}
    for k, o in m.routed.items():
        for pos, p in payloads(o):
            host = [o.get("hostIdentifier")] if o["name"] in HOSTED else []
            key = (o["name"], *host, *[text(p.get(f)) for f in HOSTED.get(o["name"], ("uuid",))])
            at = m.distinct[k]["timestamp"]
            if None not in key:
                best[key] = max(best.get(key, ()), ((at, k[1], k[2], pos), (o["name"], *k, pos, at)))
    got = jobs.keyed_route_ingest(spark, folder)
    assert norm([(*r[:5], r[5].replace(tzinfo=None)) for r in got.collect()]) == norm([v[1] for v in best.values()])


def test_fields_have_the_type_that_holds_all_their_values(spark, folder):
    routes = {r["route"] for r in load(folder, "routes")}
    kinds, values = defaultdict(set), {}
    for r in load(folder, "typed_messages"):
        o = parse(r["value"])
        if o and isinstance(o.get("name"), str) and o["name"] in routes:
            for pos, p in payloads(o):
                for f, v in p.items():
                    if v is not None:
                        kinds[o["name"], f].add(kind(v))
                        values[o["name"], r["topic"], r["partition"], r["offset"], pos, f] = v
    want = []
    for k, v in values.items():
        t = merged(kinds[k[0], k[-1]])
        want.append((*k, t, text(v), *[(float(v) if x == "double" else v) if t == x else None for x in ("bigint", "double", "boolean")]))
    assert rows(jobs.route_field_typed_view(spark, folder)) == norm(want)


def test_fleet_capacity(spark, folder):
    m, want = Messages(folder), defaultdict(lambda: [0, None, None])
    latest = {}
    for source in ("system_info", "os_version"):
        latest[source], order = {}, {}
        for k, o, h, t in m.reporting(m.by_source[source]):
            first = dict(payloads(o)).get(0)
            at = (t, m.distinct[k]["timestamp"], k[1], k[2])
            if first is not None and (h not in order or at > order[h]):
                order[h], latest[source][h] = at, first
    for h in latest["system_info"].keys() & latest["os_version"].keys():
        system, hardware = latest["os_version"][h], latest["system_info"][h]
        group = want[text(system.get("name")), text(system.get("version"))]
        group[0] += 1
        for i, f in enumerate(("cpu_logical_cores", "physical_memory"), 1):
            v = text(hardware.get(f))
            if v and v.lstrip("+-").isdigit():
                group[i] = (group[i] or 0) + int(v)
    assert rows(jobs.fleet_capacity_sql(spark, folder)) == norm([(*k, *v) for k, v in want.items()])


def test_compaction_stats(spark, folder):
    t, want, before = Trips(folder), [], ""
    for at in t.completed[3::4]:
        new = [r for r in t.valid if before < r["commit_time"] <= at]
        dropped = [r for r in t.winners(at).values() if r["op"] == "delete" and r["commit_time"] > before]
        want.append((at, len(new), len(dropped)))
        before = at
    got = trips.table_compaction_stats(spark, folder).collect()
    assert [tuple(r)[:3] for r in got] == want
    assert all(r["files_written"] >= 1 for r in got)
