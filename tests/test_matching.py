"""One-to-one matching against a literal sequential version of the rule."""

import random
from collections import Counter

from segwatch.operators.matching import lifo_matches


def sequential(entries, exits, w):
    """Exits in ascending time; each takes the latest unmatched entry with 0 < tb - ta <= w."""
    out = []
    by_plate = {}
    for p, t in entries:
        by_plate.setdefault(p, [[], []])[0].append(t)
    for p, t in exits:
        by_plate.setdefault(p, [[], []])[1].append(t)
    for p, (ens, exs) in by_plate.items():
        unmatched = sorted(ens)
        for tb in sorted(exs):
            cands = [ta for ta in unmatched if 0 < tb - ta <= w]
            if cands:
                ta = max(cands)
                unmatched.remove(ta)
                out.append((p, ta, tb))
    return Counter(out)


def _case(spark, seed, plates, n, span, w):
    rng = random.Random(seed)
    entries = {(rng.choice(plates), rng.randrange(span)) for _ in range(n)}
    exits = {(rng.choice(plates), rng.randrange(span)) for _ in range(n)}
    e = spark.createDataFrame(sorted(entries), "plate string, ts_ms_a long").repartition(3)
    x = spark.createDataFrame(sorted(exits), "plate string, ts_ms_b long").repartition(4)
    got = Counter(tuple(r) for r in lifo_matches(e, x, w).collect())
    return got, sequential(entries, exits, w)


def test_dense_single_plate_across_chunks(spark):
    got, want = _case(spark, 1, [""], 300, 1000, 50)
    assert got == want


def test_many_plates_with_equal_times(spark):
    got, want = _case(spark, 2, ["P1", "P2", "p1", " P1"], 400, 300, 40)
    assert got == want


def test_random_seeds(spark):
    for seed in range(3, 8):
        got, want = _case(spark, seed, ["A", "B", ""], 150, 600, 70)
        assert got == want, seed


def test_each_time_used_once(spark):
    got, _ = _case(spark, 9, ["X"], 200, 400, 30)
    entries = [a for (_, a, _b) in got.elements()]
    exits = [b for (_, _a, b) in got.elements()]
    assert len(entries) == len(set(entries)) and len(exits) == len(set(exits))


def test_dense_unreadable_plate(spark):
    got, want = _case(spark, 21, ["", "Q"], 600, 1000, 200)
    assert got == want
