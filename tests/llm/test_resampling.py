"""Resampling against a plain version that counts every feature by itself."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from testpulse.llm import resampling

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id bigint, text string"
BUCKETS = 500


def features(text):
    words = WORD.findall((text or "").encode().lower())
    return len(words), [zlib.crc32(x) % BUCKETS for x in [*words, *(a + b" " + b for a, b in zip(words, words[1:]))]]


def expected(docs, target, percent):
    found = [(doc_id, *features(text)) for doc_id, text in docs]
    s, t = Counter(), Counter()
    for _, _, buckets in found:
        s.update(buckets)
    for text in target:
        t.update(features(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + BUCKETS) / ((s[b] + 1) * (t.total() + BUCKETS)))) for b in range(BUCKETS)]
    rows = []
    for doc_id, n_words, buckets in found:
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        draw = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, n_words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(able[: percent * len(able) // 100])}
    return {(r[0], *r[2:], rank.get(r[0])) for r in rows}


def test_equals_plain_version(spark):
    long_words = " ".join(c * n for c, n in zip("abcdéf漢", (63, 64, 65, 66, 40, 500, 30)))
    docs = [(0, None), (1, ""), (2, "é"), (3, "é"), (4, long_words * 4), (5, f"x {long_words} y"), (6, "Ab é漢字1" * 5000)]
    docs += [(i, " ".join(f"W{(i * j) % 37}" for j in range(i))) for i in range(10, 300)]
    target = [" ".join(f"w{j}" for j in range(9)), None]
    rows = resampling.resample(spark.createDataFrame([(*d, 1) for d in docs], DOCS + ", weight int").repartition(5),
                               spark.createDataFrame([(t,) for t in target], "text string"), buckets=BUCKETS).collect()
    assert {tuple(r) for r in rows} == expected(docs, target, 25) and len(rows) == len(docs)


def test_repeated_rows_are_drawn_one_by_one(spark):
    docs = spark.createDataFrame([(1, "a " * 30)] * 5 + [(None, "a " * 30)], DOCS)
    ranks = [r["rank"] for r in resampling.resample(docs, docs, percent=50).collect()]
    assert sorted(ranks, key=lambda r: r or 9) == [1, 2, 3, None, None, None]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a " * 30)], DOCS)
    assert resampling.resample(docs.limit(0), docs).collect() == []
    assert [r["rank"] for r in resampling.resample(docs, docs.limit(0), percent=100).collect()] == [1]


def test_kth_key_equals_sorting(spark):
    values = [(i * 7919) % 83 for i in range(500)]
    rows = spark.createDataFrame([(v,) for v in values], "v int").select(F.struct("v").alias("key"))
    for k in (1, 77, 250, 500):
        assert resampling.kth_key(rows, k) == (sorted(values)[k - 1],)
    assert resampling.kth_key(rows, 0) is None and resampling.kth_key(rows, 501) is None
