"""Text operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import base64
import gc
import weakref
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from testpulse.llm import decontaminate, embedding_dedup, jaccard_join, licenses, packing, repeated_text, sharding, toxicity, url_filter
from testpulse.llm.hashing import word_hashes
from testpulse.llm.queries import tokenizer_file

DOCS = "doc_id bigint, text string"
WORDS = " ".join(f"word{i}" for i in range(60))
# Made up for the tests: copies, a near copy, a null, an empty and a blank text.
ROWS = [(1, WORDS), (2, WORDS), (3, WORDS + " more"), (4, None), (5, ""), (6, " \n"), (7, "two Words"), (8, "TWO words"),
        (9, "x" * 40 + WORDS[100:300])]


def test_similar_groups(spark):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(
        spark.createDataFrame(ROWS, DOCS), words=3, percent=90).collect()}
    assert got == {1: (58, 1), 2: (58, 1), 3: (59, 1), 4: (0, 4), 5: (0, 5), 6: (0, 6), 7: (1, 7), 8: (1, 7), 9: (got[9][0], 9)}


def check_repeats(spark, rows):
    """Compare with a search through all strings of 100 bytes, in the order of ids and then of rows."""
    got = {r.doc_id: r for r in repeated_text.remove_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    seen = set()
    for doc_id, text in dict.fromkeys(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            gone[i : i + 100] |= data[i : i + 100] in seen
            seen.add(data[i : i + 100])
        assert (got[doc_id].n_bytes, got[doc_id].n_removed) == (len(data), gone.sum())
        assert got[doc_id].kept_text == bytes(b for b, g in zip(data, gone) if not g).decode()


def test_remove_repeats_equals_brute_force(spark):
    check_repeats(spark, ROWS)


def test_repeated_rows_keep_their_text(spark):
    check_repeats(spark, [(1, WORDS), (1, WORDS), (2, "more " + WORDS)])
    unnamed = repeated_text.remove_repeats(spark.createDataFrame([(None, WORDS), (None, WORDS)], DOCS)).collect()
    assert [r.kept_text for r in unnamed] == [WORDS, WORDS]


def test_first_period_of_a_periodic_text_stays(spark):
    check_repeats(spark, [(1, "x" * 120), (2, "abcdefg" * 20), (3, "0123456789" * 50)])


def test_repeats_are_found_across_runs(spark):
    shared = " ".join(f"shared{i}" for i in range(40))
    rows = [(i, f"{i * 7919} begins {shared[i % 5 :]} ends {i * 104729}") for i in range(60)]
    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        check_repeats(spark, rows)
        found = spark.createDataFrame([(1, i, i, 0, shared[:168].encode()) for i in range(60)],
                                      "gram bigint, doc bigint, text_hash bigint, begin bigint, around binary")
        runs = found.coalesce(1).mapInArrow(repeated_text._compare(100), "doc bigint, text_hash bigint, begin bigint, end bigint, string binary")
        assert runs.where("string is not null").count() == 9 * 69  # nine runs of at most seven rows
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", usual)


def test_shards_are_even_and_gapless(spark):
    rows = sharding.shard_documents(spark.createDataFrame(ROWS, DOCS), 4).collect()
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(4)]
    assert sorted((r.doc_id, r.text) for r in rows) == ROWS
    assert all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} == {2, 3}


def test_longest_rule_wins(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x/", "block")], "host string, path string, verdict string")
    urls = ["http://W.A.com/x/1?q", "http://a.com/y", "http://ba.com/x/", "http://a.com", None, "no url"]
    got = url_filter.judge(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert {r.url: r.rule for r in got} == {urls[0]: "a.com/x/", urls[1]: "com/", urls[2]: "com/", urls[3]: None, None: None, "no url": None}


def test_linked_pairs_equal_exact_cosines():
    draw = np.random.default_rng(1)
    x = np.repeat(draw.normal(size=(30, 16)), 4, axis=0) + draw.normal(size=(120, 16)) * 0.25
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    i, j = embedding_dedup.linked_pairs(x, x, 0.95)
    want = np.nonzero(x @ x.T >= 0.95)
    assert set(zip(i, j)) == set(zip(*want)) and len(i) > 120


def test_embeddings_without_direction_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.01]), (3, [0.0, 0.0]), (4, None), (5, [float("nan"), 1.0]), (6, [None, 1.0]), (7, [1.0, 0.0])]
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicates(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()}
    assert got == {1: (2, 1), 2: (2, 1), 7: (2, 1), **{i: (0, i) for i in (3, 4, 5, 6)}}


def test_embeddings_in_many_tiles_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 16)
    draw = np.random.default_rng(5)
    x = np.repeat(draw.normal(size=(40, 12)), 5, axis=0) + draw.normal(size=(200, 12)) * 0.2
    x[7] = x[3]
    other = [(200 + i, v) for i, v in enumerate([[1.0, 0.1], [1.0, 0.1000000001], [0.0, 1.0]])]
    got = embedding_dedup.near_duplicates(spark.createDataFrame([*enumerate(x.tolist()), *other], "vec_id bigint, embedding array<double>")).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = dict(enumerate((unit @ unit.T >= 0.95).sum(axis=1) - 1)) | {200: 1, 201: 1, 202: 0}
    assert {r.vec_id: r.n_links for r in got} == want and len(got) == 203


def test_pairs_of_tiles_are_not_written(spark):
    tiles = spark.createDataFrame([(2, i, b"", b"", b"") for i in range(30)], embedding_dedup._TILE)
    pairs = embedding_dedup.tile_pairs(tiles)
    above = pairs._jdf.queryExecution().executedPlan().toString().split("CartesianProduct")
    assert len(above) == 2 and "Exchange" not in above[0]
    assert pairs.count() == 30 * 31 // 2 and pairs.where("same").count() == 30


def test_licence_notice_is_found_inside_a_text(spark):
    noted = f"{WORDS} Released under the MIT License. {WORDS}"  # made up for the test
    docs = spark.createDataFrame([(100, noted), (100, noted), *ROWS], DOCS)
    got = licenses.find_licenses(docs, licenses.notices(spark)).collect()
    assert [(r.doc_id, r.license, r.containment) for r in got] == [(100, "MIT", 1.0)]


def test_one_offending_sentence_makes_a_text_toxic(spark):
    model = toxicity.Model(np.zeros(toxicity.FEATURES), -6.0)
    model.weights[toxicity.sentence_words("idiot")[0]] = 12.0
    texts = ["All is well. You IDIOT! Bye.", "All is well.", "", None]  # made up for the test
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", toxicity.scores(model)("text").alias("s")).collect()
    got = {r.text: r.s for r in found}
    assert got[texts[0]].score > 0.9 and got[texts[0]].worst_sentence == 1
    assert all(got[t].score < 0.01 for t in texts[1:])


def test_packed_pieces_cover_each_document_once(spark):
    pieces = packing.pack(spark.createDataFrame(ROWS, DOCS), tokenizer_file(), window=64).collect()
    for doc_id, text in ROWS:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert sum(p.length for p in own) == own[0].doc_tokens and (text or own[0].doc_tokens == 1)
    taken = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    at = 0
    for sequence, offset, length in taken:
        assert sequence * 64 + offset == at
        at += length


def reworded_copies(spark, question, texts):
    """Numbers of the ``texts`` in which the question is found with other values."""
    found = decontaminate.contaminated(spark.createDataFrame(list(enumerate(texts)), DOCS),
                                       spark.createDataFrame([(1, question)], "item_id bigint, text string"))
    return sorted(r.doc_id for r in found.collect() if r.reworded)


def test_different_numbers_may_become_equal(spark):
    question = "A shop sells {} pens and {} books each day, so how many things does it sell in a week?"
    assert reworded_copies(spark, question.format(3, 5), [question.format(4, 4), question.format(3, 5), WORDS]) == [0]


def test_names_at_the_start_of_a_sentence_are_values(spark):
    question = "{0} has {1} apples. {0} buys {2} more. How many apples does {0} have now?"
    names = ["Anna", "Żaneta", "Ольга", "İpek"]
    assert reworded_copies(spark, question.format("Tom", 3, 4), [question.format(n, 5, 7) for n in names] + [WORDS]) == [0, 1, 2, 3]
    only_first = "{0} has {1} apples. {0} buys {2} more. {0} eats {1} of them. {0} sells {2} to a friend."
    assert reworded_copies(spark, only_first.format("Tom", 3, 4), [only_first.format("Anna", 5, 7)]) == [0]


def test_all_notices_are_found_whole(spark):
    docs = [(i, f"{WORDS} {notice} {WORDS}") for i, (_, notice) in enumerate(licenses.NOTICES)]
    got = {(r.doc_id, r.license) for r in licenses.find_licenses(spark.createDataFrame(docs, DOCS), licenses.notices(spark)).collect()}
    assert {(i, name) for i, (name, _) in enumerate(licenses.NOTICES)} == got  # and no other licence
    assert {"MIT", "BSD-3-Clause", "GPL-3.0"} <= {name for name, notice in licenses.NOTICES if len(notice) > 200}


def test_containment_does_not_depend_on_where_a_copy_begins(spark):
    notice = " ".join(f"term{i}" for i in range(124))  # 120 shingles, of which the copy holds 100
    copy = " ".join(f"term{i}" for i in range(104))
    docs = [(i, " ".join(f"before{j}" for j in range(i)) + f" {copy} {WORDS} {WORDS}") for i in range(0, 60, 4)]
    got = licenses.find_licenses(spark.createDataFrame(docs, DOCS), spark.createDataFrame([("own", notice)], "license string, notice string"))
    assert {r.doc_id: round(r.containment * 120) for r in got.collect()} == {i: 100 for i, _ in docs}


def test_two_similar_notices_are_both_found(spark):
    wanted = [notice for name, notice in licenses.NOTICES if name in ("GPL-3.0", "LGPL-3.0") and len(notice) > 200]
    docs = spark.createDataFrame([(1, f" {WORDS} ".join(wanted))], DOCS)
    assert {r.license for r in licenses.find_licenses(docs, licenses.notices(spark)).collect()} == {"GPL-3.0", "LGPL-3.0"}


def test_long_clean_texts_stay_clean():
    model = toxicity.Model(np.zeros(toxicity.FEATURES), -6.0)
    model.weights[toxicity.sentence_words("idiot")[0]] = 5.0
    clean, bad = ("All is well. " * 5000, "You idiot! " * 3)  # made up for the test

    def score(text):
        return toxicity.document_score(model.sentence_scores(*toxicity.sentence_words(text)))

    assert score(clean) == score("All is well.") < 0.01
    assert score(clean + "You idiot!") == score("You idiot!") < score(clean + bad)


def test_items_of_numbers_are_found_with_the_same_values(spark):
    item = "Compute 12 + 7 * 3 - 4 + 25 for me."
    texts = [f"{WORDS}. {item} {WORDS}", f"{WORDS}. {item.replace('12', '13')} {WORDS}", WORDS]
    found = decontaminate.contaminated(spark.createDataFrame(list(enumerate(texts)), DOCS), spark.createDataFrame([(1, item)], "item_id bigint, text string"))
    assert [(r.doc_id, r.matched, r.reworded) for r in found.collect()] == [(0, 1, False)]


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([], DOCS)
    clashing = spark.createDataFrame([(*r, 1, "x") for r in ROWS], DOCS + ", n int, license string")
    benchmark = spark.createDataFrame([(1, WORDS)], "item_id bigint, text string")
    for table in (docs, clashing):
        full = table is clashing
        assert licenses.find_licenses(table, licenses.notices(spark)).count() == 0
        assert decontaminate.contaminated(table, benchmark).count() == (4 if full else 0)
        assert decontaminate.contaminated(table, benchmark.limit(0)).count() == 0
        assert packing.pack(table, tokenizer_file()).select("doc_id").distinct().count() == (9 if full else 0)
        labels = table.selectExpr("doc_id", "1 toxic")
        assert toxicity.score_held_out(table, labels).count() == (9 if full else 0)
        assert repeated_text.remove_repeats(table).count() == (9 if full else 0)


def test_windows_hash_each_distinct_word_once(monkeypatch):
    """Documents share most of their words, so the hashing must not grow with the text."""
    hashed = []
    monkeypatch.setattr(decontaminate, "word_hashes", lambda words: hashed.append(len(words)) or word_hashes(words))
    texts = pa.RecordBatch.from_arrays([pa.array([1, 2, 3, 4]), pa.array([WORDS, f"{WORDS} {WORDS}", None, "In 5 Kg of Flour"])], ["id", "text"])
    found = pa.Table.from_batches(decontaminate._windows(8, [8], np.full(1 << 20, -1).view(np.uint64), False)([texts]))
    assert found["id"].to_pylist().count(2) == 2 * len(WORDS.split()) * 2 - 7
    assert sum(hashed) < 12


def test_packing_leaves_no_words_in_the_worker(monkeypatch):
    """A worker that goes on to other tasks must not carry the words of those before."""
    made = []

    class Watched(packing.WordTokens):
        def __init__(self, *args):
            super().__init__(*args)
            made.append(weakref.ref(self))

    monkeypatch.setattr(packing, "WordTokens", Watched)
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    ranks = b"".join(b"%s %d\n" % (base64.b64encode(bytes([i])), i) for i in range(256))
    rows = pa.RecordBatch.from_arrays([pa.array([1]), pa.array(["ab ab"])], ["id", "text"])
    assert [x["n_tokens"].to_pylist() for x in packing._tokenise(ranks, 0)([rows])] == [[6]]
    gc.collect()
    assert len(made) == 1 and made[0]() is None
