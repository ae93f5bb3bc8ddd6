"""Jobs on trips and offenders over time, against plain Python over the trips and violations they build on."""

import datetime as dt
from collections import Counter, defaultdict
from statistics import median

import pytest

from segwatch.operators.windows import window_counts as count_windows
from segwatch.plans import insights
from segwatch.plans.detections import detection_table
from segwatch.plans.enforcement import nearest_exit_pairs, violation_list

HOUR = 3_600_000
DAY = 24 * HOUR


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def trips(spark, base):
    return [(r.ts_ms_a, r.ts_ms_b) for r in nearest_exit_pairs(spark, base).collect()]


def millis(t):
    return round(t.replace(tzinfo=t.tzinfo or dt.timezone.utc).timestamp() * 1000)


def hour_starts(df):
    return df.selectExpr("unix_millis(hour_start) AS hour", "* EXCEPT (hour_start)").collect()


def test_repeat_offenders(spark, base):
    days = defaultdict(Counter)
    fines = Counter()
    for r in violation_list(spark, base).collect():
        if r.plate:
            days[r.plate][r.ts_ms_a // DAY] += 1
            fines[r.plate, r.ts_ms_a // DAY] += r.fine_eur
    want = set()
    for plate, found in days.items():
        windows = [[d for d in sorted(found) if start <= d < start + 30] for start in sorted(found)]
        worst = max(windows, key=lambda w: (len(w), -w[0]))
        if len(worst) > 1:
            bounds = [dt.date(1970, 1, 1) + dt.timedelta(days=d) for d in (worst[0], worst[-1])]
            want.add((plate, len(worst), *bounds, sum(found[d] for d in worst), sum(fines[plate, d] for d in worst)))
    assert want and {tuple(r) for r in insights.plate_repeat_offenders(spark, base).collect()} == want


def test_occupancy(spark, base, trips):
    stays = defaultdict(list)
    for a, b in trips:
        for hour in range(a // HOUR * HOUR, b, HOUR):
            stays[hour].append((max(a, hour), min(b, hour + HOUR)))
    want = set()
    for hour, found in stays.items():
        inside = {s: sum(a <= s < b for a, b in found) for s, _ in found}
        peak = max(inside.values())
        want.add((hour, len(found), peak, min(s for s, n in inside.items() if n == peak), sum(b - a for a, b in found)))
    assert {tuple(r) for r in hour_starts(insights.segment_occupancy(spark, base))} == want


def test_travel_times(spark, base, trips):
    hours = defaultdict(list)
    for a, b in trips:
        hours[a // HOUR].append(b - a)
    medians = {h: median(x) for h, x in hours.items()}
    slots = defaultdict(list)
    for h, m in medians.items():
        slots[h % 168].append(m)
    want = {(h * HOUR, len(hours[h]), m, median(slots[h % 168]), len(slots[h % 168]), m - median(slots[h % 168])) for h, m in medians.items()}
    assert {tuple(r) for r in hour_starts(insights.unusual_travel_times(spark, base))} == want


def test_anonymised_history_keeps_violations_and_counts(spark, base):
    full, kept = detection_table(spark, base), insights.anonymised_history(spark, base)
    assert kept.count() == full.count()
    proof = {r.plate for r in violation_list(spark, base).select("plate").distinct().collect()}
    assert {r.plate for r in kept.select("plate").distinct().collect()} == proof | {None}
    assert Counter(tuple(r) for r in count_windows(full).collect()) == Counter(tuple(r) for r in count_windows(kept).collect())
