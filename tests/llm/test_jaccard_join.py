"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from testpulse.llm import jaccard_join

DOCS = "doc_id bigint, text string, n int"


def expected(rows, words, percent):
    sets = {}
    for doc_id, text in rows:
        found = (text or "").lower().split()
        sets[doc_id] = {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    root = {doc_id: doc_id for doc_id in sets}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {(doc_id, len(found), top(doc_id)) for doc_id, found in sets.items()}


def families(seed):
    """Made-up texts: families whose members lie on both sides of the threshold, copies, a shared passage, odd ones."""
    draw = random.Random(seed)
    passage = [f"shared{i}" for i in range(30)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "two Words"), (4, "TWO words"), (5, "two words more")]
    for family in range(12):
        base = [f"w{draw.randint(0, 400)}" for _ in range(draw.randint(20, 90))] + passage * (family % 3 == 0)
        for _ in range(draw.randint(2, 9)):
            text = list(base)
            for _ in range(draw.randint(0, 4)):
                text[draw.randrange(len(text))] = f"x{draw.randint(0, 99999)}"
            rows.append((len(rows), " ".join(text)))
    return rows + [(len(rows) + i, rows[10 + i][1]) for i in range(5)]


@pytest.mark.parametrize("words, percent, block", [(3, 90, 2000), (5, 80, 2000), (3, 80, 3)])
def test_equals_all_pairs(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(jaccard_join, "_BLOCK_ROWS", block)
    monkeypatch.setattr(jaccard_join, "_PAIRS_AT_ONCE", 7 if block == 3 else 1 << 21)
    monkeypatch.setattr(jaccard_join, "_BANDS", 1 if block == 3 else 6)  # leave more to the product
    rows = families(words + percent)
    got = jaccard_join.similar_groups(spark.createDataFrame([(*r, 1) for r in rows], DOCS), words, percent).collect()
    want = expected(rows, words, percent)
    assert {tuple(r) for r in got} == want and len(got) == len(rows)
    assert 10 < len({r[2] for r in want}) < len(rows) - 10


@pytest.mark.parametrize("batch, block", [(5, 4), (50, 4), (5, 1000)])
def test_frequent_grams_are_passed_on_in_blocks(monkeypatch, batch, block):
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(jaccard_join, "_BLOCK_ROWS", block)
    grams = np.sort(np.random.default_rng(2).choice([-9, 1, 1, 1, 2, 3, 4, 5], 60))
    rows = pa.table({"gram": grams, "class": pa.array([bytes([i]) for i in range(60)]), "group": np.arange(60) % 7, "n": np.full(60, 10), "left": np.full(60, 10),
                     "blocks": pa.array([bytes([10]) + bytes(255)] * 60)})
    pairs, blocks = set(), {}
    for out in jaccard_join._meet(80)(iter(rows.to_batches(max_chunksize=batch))):
        for row in out.to_pylist():
            if row["gram"] is None:
                pairs.add((row["a"], row["b"]))
            else:
                blocks.setdefault(row["gram"], []).append((row["block"], row["rows"]))
    for found in blocks.values():
        assert sorted(number for number, _ in found) == list(range(len(found)))
        for k, x in found:
            for m, y in found:
                if m >= k:
                    given = pa.record_batch({"rows": pa.array([x]), "other_rows": pa.array([y if m > k else None], pa.binary())})
                    pairs |= {(r["a"], r["b"]) for out in jaccard_join._meet_blocks(80)(iter([given])) for r in out.to_pylist()}
    assert pairs == {(bytes([i]), bytes([j])) for i in range(60) for j in range(i + 1, 60) if grams[i] == grams[j] and i % 7 != j % 7}
    assert bool(blocks) == (block == 4)


@pytest.mark.parametrize("batch, block", [(5, 4), (50, 4), (5, 1000)])
def test_grams_of_one_group_are_dropped(monkeypatch, batch, block):
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(jaccard_join, "_BLOCK_ROWS", block)
    grams = np.sort(np.random.default_rng(2).integers(0, 12, 60))
    groups = np.where(grams % 3 == 0, 7, np.arange(60) % 5)
    rows = pa.table({"gram": grams, "group": groups, "class": np.arange(60)})
    got = [r["class"] for out in jaccard_join._shared_grams(iter(rows.to_batches(max_chunksize=batch))) for r in out.to_pylist()]
    mixed = {i for i in range(60) if len(set(groups[grams == grams[i]])) > 1}
    assert len(got) == len(set(got)) and mixed <= set(got)
    assert set(got) == mixed or block == 4


def test_sets_that_differ_are_told_apart_by_few_bytes():
    import numpy as np
    import pyarrow as pa

    draw = np.random.default_rng(3)
    base = draw.integers(0, 1 << 63, 200, np.uint64)
    sets = [base, np.append(base[10:], draw.integers(0, 1 << 63, 10, np.uint64)), draw.integers(0, 1 << 63, 200, np.uint64)]
    odd = [jaccard_join._odd_blocks(x) for x in sets]
    rows = pa.table({"n": [200] * 3, "left": [200] * 3, "group": [1, 2, 3], "blocks": pa.array(odd)})
    i, j = np.array([0, 0, 1]), np.array([1, 2, 2])
    assert {len(x) for x in odd} == {32}
    assert jaccard_join._may_link(rows, i, j, 90).tolist() == [0]  # 190 of 210 n-grams are shared


def test_links_of_a_large_group_stay_few(spark, monkeypatch):
    """Made-up copies of one text, half of them too far from each other: links grow with the copies, not their square."""
    draw, rows = random.Random(5), []
    for i in range(120):
        words = [f"w{k}" for k in range(200)]
        for k in range(1 + i % 2):
            words[draw.randrange(3, 197)] = f"new{i}x{k}"
        rows.append((i, " ".join(words), 1))
    sizes, stored = {}, jaccard_join.stored

    def counted(df, name, *args):
        table = stored(df, name, *args)
        sizes[name] = sizes.get(name, 0) + (table.count() if name in ("similar", "meetings") else 0)
        return table

    monkeypatch.setattr(jaccard_join, "stored", counted)
    got = jaccard_join.similar_groups(spark.createDataFrame(rows, DOCS), 3, 90).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(i, 0) for i in range(120)}
    assert sizes["similar"] < 8 * 120, sizes
    assert sizes["meetings"] < 8 * 120, sizes


def test_texts_without_a_partner_are_not_sent_around(spark, monkeypatch):
    """Made-up texts that share nothing, and two near copies: only those two are looked up for pairs."""
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(60)), 1) for i in range(150)]
    rows.append((150, rows[7][1] + " end", 1))
    sizes, stored = {}, jaccard_join.stored

    def counted(df, name, *args):
        table = stored(df, name, *args)
        sizes.setdefault(name, []).append(table.count() if name in ("bands", "paired") else 0)
        return table

    monkeypatch.setattr(jaccard_join, "stored", counted)
    got = jaccard_join.similar_groups(spark.createDataFrame(rows, DOCS), 3, 90).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(i, 7 if i == 150 else i) for i in range(151)}
    assert 0 < sum(sizes["bands"]) <= 8 and max(sizes["paired"]) <= 4, sizes
