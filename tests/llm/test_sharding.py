"""Shards of equal size that keep groups together. All rows are made up for the tests."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tessera.llm import sharding


def dealt(spark, groups, shards=8):
    rows = [(i if i % 11 else None, g, "x", 0, 1) for i, g in enumerate(groups)]
    df = spark.createDataFrame(rows, "doc_id long, group long, lang string, lot int, slot int")
    out = sharding.balanced_shards(df, shards)
    assert out.columns == ["doc_id", "group", "lang", "lot", "shard", "slot"]
    return out.collect()


@pytest.mark.parametrize("groups", [
    list(range(503)),                                               # nothing is linked
    [i // 4 for i in range(600)],                                   # everything is linked
    [0] * 400 + [1] * 90 + [i // 3 for i in range(300, 1010)],      # one group is larger than a shard
    [7] * 100, [1, 1, 1], [5], []])
def test_sizes_differ_by_one_and_slots_have_no_gaps(spark, groups):
    got = dealt(spark, groups)
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert Counter(r["group"] for r in got) == Counter(groups)
    assert sorted(len(slots[i]) for i in range(8)) == sorted(sharding.quota(len(groups), 8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_groups_stay_together_where_they_fit(spark):
    groups = [0] * 330 + [1] * 60 + [2 + i // 5 for i in range(200)] + [1000 + i for i in range(410)]
    held = defaultdict(set)
    for r in dealt(spark, groups):
        held[r["group"]].add(r["shard"])
    # 1000 rows in 8 shards: the largest group needs three of them at least
    assert 3 <= len(held[0]) <= 4
    assert sum(len(held[g]) > 1 for g in range(1, 42)) <= 2
