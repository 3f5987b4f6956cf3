"""Spelling variants against a search through all pairs of words."""

from __future__ import annotations

import random
import zlib

from testpulse.llm import spelling_variants

WORDS = "word string, n bigint"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(counts):
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    form = {a: min(near[a], key=lambda b: (-counts[b], b)) for a in counts if near[a]}
    form = {a: b for a, b in form.items() if counts[b] >= 2 * counts[a]}
    rows = set()
    for a, n in counts.items():
        root = a
        while root in form:
            root = form[root]
        rows.add((a, n, len(near[a]), form.get(a), counts.get(form.get(a)), root))
    return rows


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "_PAIRS_AT_ONCE", 1000)
    draw = random.Random(3)
    words = {"".join(draw.choices("abgéÉÿ", k=draw.randint(1, 6))) for _ in range(900)} | {"é" * 3000, "é" * 2999 + "a", "é" * 3001}
    counts = {word: 2 ** draw.randint(0, 12) for word in sorted(words)}
    got = spelling_variants.group_variants(spark.createDataFrame(list(counts.items()), WORDS)).collect()
    assert {tuple(r) for r in got} == expected(counts) and len(got) == len(counts)


def test_tiles_of_one_block_meet(spark):
    draw = random.Random(4)
    counts = {"".join(draw.choices("agmsy", k=7)): draw.randint(1, 50) for _ in range(6000)}  # all five letters are in one group
    got = spelling_variants.near_words(spark.createDataFrame(list(counts.items()), WORDS)).collect()
    want = {}
    for word in counts:
        others = {word[:k] + c + word[k + 1 :] for k in range(7) for c in "agmsy"} - {word}
        if found := [o for o in others if o in counts]:
            best = min(found, key=lambda o: (-counts[o], o))
            want[word] = (len(found), best, counts[best])
    assert {r.word: (r.n_near, r.form, r.form_n) for r in got} == want


def test_words_are_counted_with_lost_letters(spark):
    rows = [(i, f"Über {'x' * 30}1Haus, haus") for i in range(200)] + [(1, None), (2, ""), (None, "haus")]
    want = {}
    for doc_id, text in rows:
        for word in (text or "").replace("1", " ").replace(",", "").replace("H", "h").split():
            draw = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if draw % 97 == 0:
                word = word[: draw % len(word)] + word[draw % len(word) + 1 :]
            want[word] = want.get(word, 0) + 1
    got = spelling_variants.count_words(spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, n int"), 1, 1)
    assert {r.word: r.n for r in got.collect()} == want and len(want) > 3


def test_no_words_give_no_rows(spark):
    assert spelling_variants.group_variants(spark.createDataFrame([], WORDS)).collect() == []
