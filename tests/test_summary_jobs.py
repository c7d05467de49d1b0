"""Short summaries of hosts and trips against the brute-force model."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from fleetlake.plans import hosts, messages, topic_stats, trips
from tests.model import Messages, Trips, norm, payloads, text


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def rows(df):
    return norm([tuple(r) for r in df.collect()])


def test_trip_summaries(spark, folder):
    t = Trips(folder)
    snap = t.snapshot_rows()
    fare = 1 + Trips.COLS.index("fare")
    assert rows(trips.distinct_commits(spark, folder)) == norm({(r[0],) for r in snap})
    assert rows(trips.filter_compare(spark, folder)) == norm([r for r in snap if r[fare] is not None and r[fare] > 21.0])
    riders = defaultdict(list)
    for r in t.snapshot().values():
        riders[r["partitionpath"]].append(r["rider"])
    want = [(p, len(v), len(set(v) - {None})) for p, v in riders.items()]
    assert rows(trips.external_table(spark, folder)) == norm(want)


def test_installed_packages(spark, folder):
    m, latest = Messages(folder), {}
    runs = m.runs("deb_packages")
    for h, t in runs:
        latest[h] = max(t, latest.get(h, t))
    versions = {(h, text(p.get("name")), text(p.get("version"))) for h, t in latest.items() for p in runs[h, t]}
    spread = Counter((n, v) for _, n, v in versions)
    assert rows(hosts.package_version_spread(spark, folder)) == norm([(*k, n) for k, n in spread.items()])


def test_system_info_payloads(spark, folder):
    m = Messages(folder)
    names = ["hostname", "uuid", "cpu_brand", "cpu_logical_cores", "cpu_sockets", "computer_name"]
    want = [(*k, pos, *[text(p.get(n)) for n in names]) for k, o in m.routed.items()
            if o["name"] == m.by_source["system_info"] for pos, p in payloads(o)]
    assert rows(messages.parse_payload(spark, folder)) == norm(want)


def test_operating_systems(spark, folder):
    latest = Messages(folder).latest("os_version")
    first = {h: (t, payloads(o)[0][1]) for h, (t, o) in latest.items() if payloads(o)}
    names = ["name", "version", "codename", "platform"]
    want = [(h, t, *[text(p.get(n)) for n in names], int(p["major"])) for h, (t, p) in first.items()]
    assert rows(hosts.host_os_latest(spark, folder)) == norm(want)
    counts = Counter((text(p.get("name")), text(p.get("version"))) for _, p in first.values())
    assert rows(hosts.os_distribution(spark, folder)) == norm([(*k, n) for k, n in counts.items()])


def test_most_installed_packages(spark, folder):
    runs, latest = Messages(folder).runs("deb_packages"), {}
    for h, t in runs:
        latest[h] = max(t, latest.get(h, t))
    installed = Counter(n for h, t in latest.items() for n in {text(p.get("name")) for p in runs[h, t]} - {None})
    top = sorted(installed.items(), key=lambda x: (-x[1], x[0]))[:20]
    assert rows(hosts.package_popularity_topk(spark, folder)) == [(i, *x) for i, x in enumerate(top, 1)]


def test_hourly_counts(spark, folder):
    seen = defaultdict(lambda: [0, 0, set()])
    for _, o, h, t in Messages(folder).reporting():
        found = seen[o["name"], t // 3600 * 3600]
        found[0] += 1
        found[1] += len(payloads(o))
        found[2].add(h)
    found = topic_stats.route_hourly_counts(spark, folder)
    found = found.withColumn("hour", found.hour.cast("string"))
    hour = lambda t: str(datetime(1970, 1, 1) + timedelta(seconds=t))
    assert rows(found) == norm([(r, hour(t), n, p, len(h)) for (r, t), (n, p, h) in seen.items()])


def test_commit_statistics_and_rejected_changes(spark, folder):
    t = Trips(folder)
    kinds = Counter()
    for versions in t.versions().values():
        live = False
        for v in versions:
            upsert = v["op"] == "upsert"
            kinds[v["commit_time"], ("update" if live else "insert") if upsert else ("delete" if live else "noop")] += 1
            live = upsert
    changes = {r["change_id"]: r for r in t.changes}.values()
    keyless = Counter(r["commit_time"] for r in changes if r["uuid"] is None)
    want = [(c, *[kinds[c, k] for k in ("insert", "update", "delete", "noop")], keyless[c]) for c in t.completed]
    assert rows(trips.commit_stats(spark, folder)) == norm(want)

    def reason(r):
        if r["uuid"] is None:
            return "null_key"
        if r["op"] not in ("upsert", "delete"):
            return "bad_op"
        needed = ("rider", "driver", "begin_lat", "begin_lon", "end_lat", "end_lon")
        return "null_fields" if r["op"] == "upsert" and any(r[c] is None for c in needed) else None

    want = [(r["change_id"], r["commit_time"], reason(r)) for r in changes if reason(r)]
    assert rows(trips.reject_invalid_changes(spark, folder)) == norm(want)
    assert rows(trips.trip_time_travel_query(spark, folder)) == norm(t.snapshot_rows("20240310000000"))
