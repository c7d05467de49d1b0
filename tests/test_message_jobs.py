"""Message jobs against the brute-force model, on the sf0.01 tables and the odd tables."""

import datetime
import json
from collections import defaultdict

import pytest

from fleetlake.plans import hosts, messages, topic_stats
from tests.model import Messages, RESERVED, event_time, kind, load, merged, norm, payloads, text

FOLDERS = ["sf0.01", "odd"]
EPOCH = datetime.datetime(1970, 1, 1)


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, Messages(folder)


def rows(df):
    return norm([tuple(r) for r in df.collect()])


def test_route_filter(spark, case):
    folder, m = case
    want = [(*k, o["name"]) for k, o in m.routed.items()]
    assert rows(messages.route_filter(spark, folder)) == norm(want)


def test_route_counts(spark, case):
    folder, m = case
    per = defaultdict(lambda: [0, 0])
    for o in m.routed.values():
        per[o["name"]][0] += 1
        per[o["name"]][1] += len(payloads(o))
    want = [(r, *per[r]) for r in m.routes]
    assert rows(messages.route_counts(spark, folder)) == norm(want)


def test_long_form_with_fill(spark, case):
    folder, m = case
    assert rows(messages.fill_empty(spark, folder)) == norm(m.long_form(fill="temp"))


def test_parse_envelope(spark, case):
    folder, m = case
    want = []
    for k, o in m.parsed.items():
        if o is None:
            continue
        cols = text(o["columns"]) if "columns" in o and o["columns"] is not None else None
        snap = len(o["snapshot"]) if isinstance(o.get("snapshot"), list) else None
        want.append((*k, text(o.get("name")), text(o.get("hostIdentifier")), cols, snap))
    assert rows(messages.parse_envelope_job(spark, folder)) == norm(want)


def test_explode_and_ids(spark, case):
    folder, m = case
    want = [(o["name"], *k, pos, sum(v is not None for v in p.values()))
            for k, o in m.routed.items() for pos, p in payloads(o)]
    assert rows(messages.explode_payloads(spark, folder)) == norm(want)
    assert rows(messages.row_id(spark, folder)) == norm([w[1:5] for w in want])


def test_drop_colliding(spark, case):
    folder, m = case
    want = []
    for k, o in m.routed.items():
        for pos, p in payloads(o):
            want.append((*k, pos, m.distinct[k]["timestamp"], text(p.get("timestamp"))))
    assert rows(messages.drop_colliding(spark, folder)) == norm(want)


def test_infer_payload_schema(spark, case):
    folder, m = case
    kinds = defaultdict(set)
    for o in m.routed.values():
        for _, p in payloads(o):
            for f, v in p.items():
                if v is not None:
                    kinds[(o["name"], f)].add(kind(v))
    want = [(r, f, merged(ks)) for (r, f), ks in kinds.items()]
    assert rows(messages.infer_payload_schema(spark, folder)) == norm(want)


def test_json_source(spark, case):
    folder, m = case
    kinds = defaultdict(set)
    for r in m.raw:
        o = m.parsed.get((r["topic"], r["partition"], r["offset"]))
        if o is None:
            continue
        for f, v in o.items():
            if v is not None:
                kinds[f].add(kind(v))
    want = [(f, merged(ks)) for f, ks in kinds.items()]
    assert rows(messages.json_source(spark, folder)) == norm(want)


def test_host_inventory(spark, case):
    folder, m = case
    want = []
    for h, (t, o) in m.latest("system_info").items():
        ps = payloads(o)
        p = ps[0][1] if ps else {}
        def as_int(x):
            try:
                return int(text(x)) if x is not None else None
            except ValueError:
                return None
        want.append((h, t, text(p.get("hostname")), text(p.get("uuid")), text(p.get("cpu_brand")),
                     text(p.get("computer_name")), as_int(p.get("cpu_logical_cores")),
                     as_int(p.get("physical_memory"))))
    assert rows(hosts.host_inventory_latest(spark, folder)) == norm(want)


def test_packages_latest_and_changes(spark, case):
    folder, m = case
    runs = m.runs("deb_packages")
    by_host = defaultdict(list)
    for (h, t) in runs:
        by_host[h].append(t)
    latest = []
    changes = []
    for h, ts in by_host.items():
        ts.sort()
        last = ts[-1]
        latest += list({(h, last, text(p.get("name")), text(p.get("arch")), text(p.get("version")))
                        for p in runs[(h, last)]})
        def pk(t):
            d = {}
            for p in runs[(h, t)]:
                key = (text(p.get("name")), text(p.get("arch")))
                v = text(p.get("version"))
                d[key] = max([x for x in (d.get(key), v) if x is not None], default=None)
                d.setdefault(key, None)
            return d
        for a, b in zip(ts, ts[1:]):
            old, new = pk(a), pk(b)
            for key in set(old) | set(new):
                if key not in old:
                    changes.append((h, b, *key, "added", None, new[key]))
                elif key not in new:
                    changes.append((h, b, *key, "removed", old[key], None))
                elif old[key] != new[key]:
                    changes.append((h, b, *key, "changed", old[key], new[key]))
    assert rows(hosts.host_packages_latest(spark, folder)) == norm(latest)
    assert rows(hosts.package_changes_job(spark, folder)) == norm(changes)


def test_install_periods(spark, case):
    folder, m = case
    runs, times = m.runs("deb_packages"), defaultdict(list)
    for h, t in sorted(runs):
        times[h].append(t)
    want = []
    for h, ts in times.items():
        held = [{tuple(text(p.get(f)) for f in ("name", "arch", "version")) for p in runs[(h, t)]} for t in ts]
        for i, packages in enumerate(held):
            for package in packages - (held[i - 1] if i else set()):
                j = i
                while j < len(ts) and package in held[j]:
                    j += 1
                want.append((h, *package, ts[i], ts[j - 1], ts[j] if j < len(ts) else None, j - i))
    assert rows(hosts.package_install_periods(spark, folder)) == norm(want)


def test_report_completeness(spark, case):
    folder, m = case
    intervals = {r["route"]: r["interval_s"] for r in load(folder, "routes")}
    times = defaultdict(set)
    for _, o, h, t in m.reporting():
        times[(o["name"], h)].add(t)
    want = []
    for (route, h), found in times.items():
        ts, step = sorted(found), intervals[route]
        expected = (ts[-1] - ts[0]) // step + 1 if step > 0 else None
        gap = max((b - a for a, b in zip(ts, ts[1:])), default=None)
        want.append((route, h, ts[0], ts[-1], len(ts), expected, expected and len(ts) / expected, gap))
    assert rows(hosts.report_completeness(spark, folder)) == norm(want)


def test_last_seen_and_stale(spark, case):
    folder, m = case
    per = {}
    for k, o, h, t in m.reporting():
        ts = m.distinct[k]["timestamp"]
        a = per.setdefault(h, [t, ts, 0, set()])
        a[0], a[1] = max(a[0], t), max(a[1], ts)
        a[2] += 1
        a[3].add(o["name"])
    want = [(h, a[0], a[1], a[2], len(a[3])) for h, a in per.items()]
    assert rows(hosts.host_last_seen(spark, folder)) == norm(want)
    top = max(a[0] for a in per.values())
    stale = [(h, a[0], (top - a[0]) / 3600.0) for h, a in per.items() if a[0] < top - 86400]
    assert rows(hosts.stale_hosts(spark, folder)) == norm(stale)


def test_clock_skew_and_collisions(spark, case):
    folder, m = case
    skew = defaultdict(list)
    for k, o, h, t in m.reporting(m.by_source["time"]):
        for _, p in payloads(o):
            u = text(p.get("unix_time"))
            if u is not None and u.strip().lstrip("+-").isdigit():
                skew[h].append(abs(int(u) - t))
    want = [(h, max(v), len(v)) for h, v in skew.items()]
    assert rows(hosts.host_clock_skew(spark, folder)) == norm(want)
    uu = defaultdict(dict)
    for k, o, h, t in m.reporting(m.by_source["system_info"]):
        for _, p in payloads(o):
            if p.get("uuid") is not None:
                u = text(p["uuid"])
                lo, hi = uu[h].get(u, (t, t))
                uu[h][u] = (min(lo, t), max(hi, t))
    coll = [(h, len(d), min(v[0] for v in d.values()), max(v[1] for v in d.values()))
            for h, d in uu.items() if len(d) > 1]
    assert rows(hosts.identity_collisions_job(spark, folder)) == norm(coll)


def test_lag_stats_and_late(spark, case):
    folder, m = case
    per = defaultdict(list)
    late = []
    for k, o, h, t in m.reporting():
        ts = m.distinct[k]["timestamp"]
        lag = (ts - EPOCH).total_seconds() - t
        per[o["name"]].append(lag)
        if lag > 3600:
            late.append((*k, o["name"], h, t, int(lag)))
    want = [(r, len(v), int(max(v)), sum(v) / len(v), sum(x > 3600 for x in v)) for r, v in per.items()]
    got = rows(topic_stats.ingest_lag_stats(spark, folder))
    assert [g[:3] + g[4:] for g in got] == [w[:3] + w[4:] for w in norm(want)]
    for g, w in zip(got, norm(want)):
        assert abs(g[3] - w[3]) < 1e-3
    assert rows(topic_stats.late_arrivals(spark, folder)) == norm(late)


def test_duplicates_and_gaps(spark, case):
    folder, m = case
    groups = defaultdict(list)
    for r in m.raw:
        if r["value"] is not None:
            groups[(r["key"], r["value"])].append((r["topic"], r["partition"], r["offset"]))
    want = [(min(v)[1], min(v)[2], k[0], len(v), len(set(v))) for k, v in groups.items() if len(v) >= 2]
    assert rows(topic_stats.duplicate_deliveries(spark, folder)) == norm(want)
    parts = defaultdict(set)
    for (t, p, o) in m.distinct:
        parts[(t, p)].add(o)
    gaps = []
    for (t, p), offs in parts.items():
        s = sorted(offs)
        gaps += [(t, p, a + 1, b - 1, b - a - 1) for a, b in zip(s, s[1:]) if b > a + 1]
    assert rows(topic_stats.offset_gaps_job(spark, folder)) == norm(gaps)


def test_quarantine(spark, case):
    folder, m = case
    want = []
    for k, r in m.distinct.items():
        v = r["value"]
        o = m.parsed[k]
        if v is None:
            reason = "null_value"
        elif v.strip() == "":
            reason = "empty"
        elif o is None:
            reason = "not_json"
        elif not isinstance(o.get("name"), str):
            reason = "no_name"
        elif o["name"] not in m.routes:
            reason = "unknown_route"
        elif not payloads(o):
            reason = "no_payload"
        else:
            continue
        want.append((*k, reason))
    assert rows(messages.quarantine_bad_messages(spark, folder)) == norm(want)


def test_schema_drift(spark, case):
    folder, m = case
    agg = {}
    names = {"bigint": "number", "double": "number", "struct": "object"}
    for k, o, h, t in m.reporting():
        for _, p in payloads(o):
            for f, v in p.items():
                if v is None:
                    continue
                kk = names.get(kind(v), kind(v))
                a = agg.setdefault((o["name"], f, kk), [0, t, t])
                a[0] += 1
                a[1], a[2] = min(a[1], t), max(a[2], t)
    want = [(*key, *a) for key, a in agg.items()]
    assert rows(topic_stats.schema_drift_report(spark, folder)) == norm(want)


def test_reserved_names_are_known():
    assert "timestamp" in RESERVED and event_time({"unixTime": "12"}) == 12
    assert json.loads("{}") == {}
