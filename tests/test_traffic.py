"""Bot traffic, bursts, cadence, paths and detection latency against SQL, brute force and made-up rows."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from clickwatch.config import STANDARD
from clickwatch.plans import bursts, latency, patterns
from clickwatch.sources.events import EVENT_SCHEMA
from tests import brute
from tests.compare import duck


def events(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def flood(ip, start, seconds=60, category=0):
    """Made-up clicks of a bot: one a second, each on another category."""
    return [(ip, start + i, "click", category + i) for i in range(seconds)]


def test_cadence_runs_share_a_request_and_break_at_double_seconds(spark):
    steady = [("a", t, "click", 1) for t in range(0, 50, 10)] + [("a", t, "click", 1) for t in range(43, 55, 3)]
    double = [("b", t, "click", 1) for t in range(0, 80, 10)] + [("b", 40, "view", 1)]
    found = patterns.cadence_runs(events(spark, (steady + double) * 2), more_than=3)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("a", 0, 40, 10, 5), ("a", 40, 52, 3, 5), ("b", 0, 40, 10, 5), ("b", 40, 70, 10, 4)]


def runs_in_order(rows, more_than):
    """Brute force: walks through the seconds of each address in order."""
    seconds = defaultdict(set)
    for ip, t, kind, category in rows:
        if ip is not None and brute.usable(t):
            seconds[ip, t].add((kind, category))
    found = []
    for ip in {ip for ip, _ in seconds}:
        times = sorted(t for other, t in seconds if other == ip)
        run = times[:1]
        for t in times[1:] + [None]:
            if t is not None and len(run) > 1 and (t - run[-1] != run[-1] - run[-2] or len(seconds[ip, run[-1]]) > 1) or t is None:
                if len(run) > max(1, more_than):
                    found.append((ip, run[0], run[-1], run[1] - run[0], len(run)))
                run = run[-1:]
            run.append(t)
    return sorted(found)


@pytest.mark.parametrize("more_than", [1, 3, 20])
def test_cadence_runs_over_several_blocks(spark, more_than):
    """Made-up addresses: steady ones over borders of blocks, some with double seconds or repeated rows, and random ones."""
    rng, block = random.Random(3), patterns.PATH_BLOCK_S
    rows = [(f"every {gap} s", t, "click", 1) for gap in (7, 600, block, 2 * block + 1) for t in range(5, 30 * gap, gap)]
    rows += [("random", rng.randrange(0, 3 * block), rng.choice(["click", None]), rng.choice([1, None])) for _ in range(3000)]
    rows += [("", t, None, None) for t in range(block - 40, block + 40, 4)] + [("", block, None, 1), ("", block + 20, "click", None)]
    rows += [("double at the border", t, kind, 1) for t in range(block - 50, block + 50, 10) for kind in ["click", "view"][:1 + (t == block - 10)]]
    rows += [(None, t, "click", 1) for t in range(0, 500, 5)] + [("once", 9, "click", 1), ("no time", None, "click", 1), ("early", -5, "click", 1)]
    found = patterns.cadence_runs(events(spark, rows + rows[::3]), more_than)
    assert sorted(tuple(r) for r in found.collect()) == runs_in_order(rows, more_than)


def test_no_events_have_no_cadence(spark):
    assert patterns.cadence_runs(events(spark, [])).collect() == []


def test_only_parts_of_long_runs_are_looked_at_across_blocks(spark):
    """Made-up traffic whose gaps change all the time, but for one long run."""
    rows = [("a", t * (t + 1) // 2, "click", 1) for t in range(1, 80)] + [("b", t, "click", 1) for t in range(100, 3000, 10)]
    parts = patterns.run_parts(events(spark, rows), more_than=59).groupBy("ip").count().collect()
    assert {r.ip: r["count"] for r in parts} == {"a": 3, "b": 2}


def test_steps_across_the_border_of_two_blocks(spark):
    border = patterns.PATH_BLOCK_S
    rows = [("a", border - 120, "x", 1), ("a", border, "x", 2), ("a", border + 121, "x", 3), ("a", border + 121, "x", 3)]
    assert sorted(tuple(r) for r in patterns.path_steps(events(spark, rows)).collect()) == [("a", 1, 2, 1), ("a", 3, 3, 1)]


def test_bursts_joined_over_several_blocks(spark):
    rows = [("a", t, "click", t % 20) for t in range(3000, 12000, 2)] + [("a", 12031, "click", 1)]
    found = bursts.bursts(events(spark, rows))
    assert sorted((r.burst_start, r.burst_end, r.events, r.categories) for r in found.collect()) == [
        (3000, 11998, 4500, 10), (12031, 12031, 1, 1)]


def detected(records, config=STANDARD):
    """Brute force over (timestamp, ip, unix_time, type, category): the rules tried after every timestamp."""
    groups = defaultdict(list)
    for at, ip, t, kind, category in records:
        if brute.usable(t):
            for start in (t // 60 * 60, t // 60 * 60 - 60):
                groups[start, ip].append((at, (kind or "").lower(), category))

    def flagged(rows):
        clicks, views = sum(k == "click" for _, k, _ in rows), sum(k == "view" for _, k, _ in rows)
        return (len(rows) > config.max_events and len({c for *_, c in rows} - {None}) > config.max_categories
                and (views == 0 or clicks / views > config.max_ratio))

    out = []
    for (start, ip), rows in groups.items():
        if len(rows) > config.max_events:
            at = next((at for at in sorted({r[0] for r in rows}) if flagged([r for r in rows if r[0] <= at])), None)
            if at is not None:
                out.append((start, ip, at, int(at.timestamp() // 1) - start, flagged(rows)))
    return sorted(out, key=repr)


def test_latency_equals_brute_force(spark, odd_dir):
    rows = duck(odd_dir).execute('SELECT epoch_us("timestamp"), value FROM kafka_records').fetchall()
    records = [(dt.datetime.fromtimestamp(us / 1e6), *brute.parse(brute.decode(v))[:4]) for us, v in rows]
    got = sorted((tuple(r) for r in latency.detection_latency(spark, odd_dir).collect()), key=repr)
    assert got == detected(records) and got


def test_latency_when_views_withdraw_the_alert(spark):
    at = dt.datetime(2026, 3, 2)
    step = dt.timedelta(seconds=1)
    # Made-up records: a late flood of views lowers the ratio, then more clicks raise it again.
    kinds = ["view"] * 3 + ["click"] * 12 + ["view"] * 6 + ["click"] * 30
    records = [(at + step * (i // 2), None, 600 + i, kind, i % 9) for i, kind in enumerate(kinds)]
    config = STANDARD.replace(max_events=9, max_categories=4)
    frame = spark.createDataFrame(records, "timestamp timestamp, ip string, unix_time bigint, type string, category_id int")
    got = sorted((tuple(r) for r in latency.first_detection(frame, config).collect()), key=repr)
    assert got == detected(records, config) and len(got) == 2
    early = latency.first_detection(frame.limit(21), config).collect()
    assert [r.still_flagged for r in early] == [False, False]
