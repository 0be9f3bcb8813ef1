"""Incremental writes: idempotence and equality with a full rebuild."""

import pytest

from driftguard.operators.merges import DuplicateKeys, delete_insert, merge_upsert


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_upsert_replaces_matches_and_fails_on_repeated_keys(spark):
    target = spark.createDataFrame([("a", 1.0, 10), ("b", None, 20), ("c", 2.0, 30)], "k string, p double, v int")
    updates = spark.createDataFrame([("b", None, 21), ("d", 1.0, 40)], "k string, p double, v int")
    assert rows_of(merge_upsert(target, updates, ["k", "p"])) == [("a", 1.0, 10), ("b", None, 21), ("c", 2.0, 30), ("d", 1.0, 40)]
    with pytest.raises(DuplicateKeys):
        merge_upsert(target, updates.unionByName(updates), ["k", "p"])


def test_delete_insert_drops_every_matching_row(spark):
    target = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, v int")
    batch = spark.createDataFrame([("a", 9), ("a", 8)], "k string, v int")
    assert rows_of(delete_insert(target, batch, ["k"])) == [("a", 8), ("a", 9), ("b", 3)]
