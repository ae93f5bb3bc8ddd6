"""Blocks of shingle sets, which decide what the similarity join compares at all."""

from __future__ import annotations

import numpy as np
import pytest

from segwatch.llm import similar


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_the_needed_blocks(percent):
    random = np.random.default_rng(5)
    for size in (1, 2, 9, 30, 200, 1500):
        for _ in range(20):
            values = np.unique(random.integers(0, 2**63, 2 * size, dtype=np.uint64))
            a = values[:size]
            gone = int(random.integers(0, size + 1))
            new = int(random.integers(0, size + 1))
            b = np.sort(np.concatenate([a[gone:], values[size : size + new]]))
            both = size - gone
            if not both or 100 * both < percent * (size + new):
                gone = size * (100 - percent) // 100  # as far apart as a link allows
                b = a[gone:]
            bounds = np.array([0, len(a), len(a) + len(b)])
            owner, signature = similar.block_signatures(np.concatenate([a, b]), bounds, percent)
            shared = len(np.intersect1d(signature[owner == 0], signature[owner == 1]))
            assert shared >= similar.needed_blocks(np.diff(bounds), percent).max()


def test_neighbours_pair_all_digests_of_a_mark_with_the_smallest():
    mark = np.array([7, 5, 7, 7, 9, 9], np.uint64)
    digest = np.array([3, 4, 1, 3, 8, 8])
    place, met, least, other = similar.neighbours(mark, digest)
    assert dict(zip(mark[place].tolist(), met.tolist())) == {5: False, 7: True, 9: False}
    assert sorted(zip(least.tolist(), other.tolist())) == [(1, 1), (1, 3)]


def test_neighbours_of_nothing():
    assert [len(x) for x in similar.neighbours(np.empty(0, np.uint64), np.empty(0, np.int64))] == [0, 0, 0, 0]


def test_texts_qualify_for_the_groups_they_may_have_links_in(spark):
    shared = np.arange(1, 101, dtype=np.uint64)
    rows = []
    for digest in range(1, 1201):  # every tenth text has 90 of its 100 shingles from one set; the others have shingles of their own
        own = np.arange(100, dtype=np.uint64) + np.uint64(1000 + 100 * digest)
        rows.append((7, digest % 3, digest, 100, (np.concatenate([shared[:90], own[:10]]) if digest % 10 == 0 else own).tobytes()))
    members = spark.createDataFrame(rows, "family long, group long, digest long, n_shingles long, shingles binary")
    found = {(row["digest"], row["group"]) for row in similar.qualifying(members, members, 80).collect()}
    assert {(d, g) for d in range(10, 1201, 10) for g in range(3) if g != d % 3} == found

    unions = members.where("digest <= 3").drop("digest")
    met = similar.dealt(members, unions)
    assert met.where("asking").count() == 1200
    assert met.where("not asking").count() == 3  # not once more for every few hundred texts
