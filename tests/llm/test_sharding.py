"""Sharding: exact sizes, nothing lost, and draws that follow their distribution."""

from __future__ import annotations

import numpy as np
import pytest

from testpulse.llm import sharding


@pytest.mark.parametrize("shards", [1, 3, 7])
def test_many_parts_and_pieces(spark, monkeypatch, shards):
    monkeypatch.setattr(sharding, "ROWS_PER_PIECE", 20)
    docs = spark.range(1000).selectExpr("id % 400 doc_id", "if(id % 9 = 0, null, 'same') text", "'old' slot").repartition(13)
    rows = sharding.shard_documents(docs, shards).collect()
    assert sorted((r.doc_id, r.text or "") for r in rows) == sorted((i % 400, "" if i % 9 == 0 else "same") for i in range(1000))
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(shards)]
    assert all(s == list(range(len(s))) for s in slots)
    assert sorted(map(len, slots)) == sorted(1000 // shards + (s < 1000 % shards) for s in range(shards))


def test_neighbours_are_spread_evenly(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "'' text").coalesce(4)
    rows = sharding.shard_documents(docs, 4).collect()
    tables = np.zeros((4, 4))
    for r in rows:
        tables[r.doc_id // 1000, r.shard] += 1
    assert (abs(tables - 250) < 75).all()  # more than five standard deviations
    follow = {(r.shard, r.slot): r.doc_id for r in rows}
    assert sum(follow.get((s, k + 1)) == i + 1 for (s, k), i in follow.items()) < 20


def test_no_rows_give_an_empty_table(spark):
    assert sharding.shard_documents(spark.createDataFrame([], "doc_id bigint, text string"), 3).collect() == []


def test_matrix_has_exact_totals():
    parts = [0, 5, 1_000_000_007, 3, 10_000_000_000]
    matrix = sharding.communication_matrix(parts, 6, 1)
    total = sum(parts)
    assert matrix.sum(axis=1).tolist() == parts and (matrix >= 0).all()
    assert matrix.sum(axis=0).tolist() == [total // 6 + (s < total % 6) for s in range(6)]


def test_large_urns_follow_the_same_distribution(monkeypatch):
    monkeypatch.setattr(sharding, "_LARGEST_URN", 500)
    draw = np.random.default_rng(3)
    for good, bad, rows in ((600, 900, 700), (30, 1200, 40), (900, 100, 999)):
        got = np.array([sharding._draw(draw, good, bad, rows) for _ in range(4000)])
        want = draw.hypergeometric(good, bad, rows, 4000)
        assert abs(got.mean() - want.mean()) < 5 * want.std() / 4000**0.5 * 2**0.5
        assert 0.9 < (got.std() + 1e-9) / (want.std() + 1e-9) < 1.1
