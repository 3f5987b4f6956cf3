"""Workers give memory back at the end of a task."""

from __future__ import annotations

import pyarrow as pa
import pytest

from testpulse.llm import jaccard_join, repeated_text, workers


def test_arrow_memory_goes_back_after_the_last_batch(monkeypatch):
    seen = []

    class Pool:
        def release_unused(self):
            seen.append("released")

    monkeypatch.setattr(workers.pa, "default_memory_pool", Pool)
    batches = [pa.record_batch({"x": [i]}) for i in range(3)]
    for batch in workers.tidy(lambda rows: rows)(iter(batches)):
        seen.append(batch["x"][0].as_py())
    assert seen == [0, 1, 2, "released"]


@pytest.mark.parametrize("run", [repeated_text.remove_repeats, jaccard_join.similar_groups])
def test_steps_that_read_whole_texts_are_tidy(spark, monkeypatch, run):
    wrapped = []
    monkeypatch.setattr(run.__globals__["workers"], "tidy", lambda step: wrapped.append(step) or step)
    docs = spark.createDataFrame([(1, "some words " * 20), (2, "some words " * 20)], "doc_id bigint, text string")
    assert run(docs).count() == 2
    assert len(wrapped) >= 3
