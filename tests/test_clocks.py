"""Clock jumps against trying out all levels."""

import itertools
import random

import numpy as np

from segwatch.plans.clocks import lag_levels, level_runs, sensor_clock_jumps


def test_levels_cost_least():
    rnd = random.Random(6)
    for _ in range(60):
        medians = [rnd.choice([0, 50, 120, 4000, 9000, 20_000]) + rnd.randrange(60) for _ in range(rnd.randint(1, 4))] * rnd.choice([1, 1, 12])
        runs = [(m, len(list(same))) for m, same in itertools.groupby(medians)]

        def cost(levels):
            return sum(min(abs(m - x), 1000) for m, x in zip(medians, levels)) + 10_000 * sum(a != b for a, b in itertools.pairwise(levels))

        got = lag_levels(np.array(medians)).tolist()
        if len(medians) <= 4:
            choices = sorted({100 * ((m // 100) + k) for m, _ in runs for k in (-1, 0, 1)})
            assert tuple(got) == min(itertools.product(choices, repeat=len(medians)), key=lambda levels: (cost(levels), levels))


def test_planted_jump(spark):
    hours = [("A", 3_600_000 * k, 300 + k % 7 - 1000 * (40 <= k < 90)) for k in range(120)] + [("B", 3_600_000 * k, 290 + k % 20) for k in range(50)]
    got = level_runs(spark.createDataFrame(hours, "radar_id string, hour_ms long, lag_ms long")).orderBy("radar_id", "from_hour").collect()
    assert [(r.radar_id, r.hours, r.level_ms, r.jump_ms) for r in got] == [("A", 40, 300, None), ("A", 50, -700, -1000), ("A", 30, 300, 1000), ("B", 50, 300, None)]


def test_archive(spark, data_root):
    runs = sensor_clock_jumps(spark, f"{data_root}/odd").collect()
    assert {r.radar_id for r in runs} == {"A", "B"}
    assert all(r.hours >= 1 and r.level_ms % 100 == 0 and r.from_hour <= r.to_hour for r in runs)
