"""Judge URLs by a list of rules on hosts and paths.

Every URL gives the keys of all rules that could fit it: each parent domain with each path prefix
of a length that some rule has. A Bloom filter of the listed keys drops nearly all of them, and an
exact join with the list drops the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from testpulse.llm import bloom

_SEED = 42  # that of Spark's xxhash64


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _possible(words: np.ndarray, lengths: list[int]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, keys = [], []
            for row, (host, path) in enumerate(zip(batch["host"], batch["path"])):
                labels = host.split(".")
                parents = [".".join(labels[i:]) for i in range(len(labels))]
                for length in lengths:
                    if length <= len(path):
                        keys += [parent + "\n" + path[:length] for parent in parents]
                        rows += [row] * len(parents)
            hashes = np.fromiter((xxhash.xxh64_intdigest(k.encode(), _SEED) for k in keys), np.uint64, len(keys))
            hit = np.flatnonzero(bloom.may_contain(words, hashes))
            found = batch.iloc[np.array(rows, np.int64)[hit]].reset_index(drop=True)
            yield found.assign(key=[keys[i] for i in hit])

    return run


def judge(urls: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules(host, path, verdict)`` fit their host and its subdomains where the URL's path starts
    with theirs. The longest rule wins, of equally long ones that with the longer host, then a
    block. URLs that no rule fits, null ones included, get ``default`` and a null rule. Columns of
    ``urls`` named like the results are replaced. Rules with a null part are ignored.
    """
    listed = rules.where("host is not null and path is not null and verdict is not null").select(
        F.concat("host", F.lit("\n"), "path").alias("key"), F.concat("host", "path").alias("rule"),
        F.length("host").alias("host_length"), "verdict").distinct()
    lengths = [r[0] for r in rules.where("path is not null").select(F.length("path")).distinct().collect()]
    words = bloom.build(listed.select(F.xxhash64("key")))
    urls = urls.withColumns({"host": host_of(F.col(url_column)), "path": path_of(F.col(url_column))}).drop("rule", "verdict")
    rank = F.struct(F.length("rule"), "host_length", "verdict", "rule")
    best = urls.select("host", "path").distinct().mapInPandas(
        _possible(words, lengths), "host string, path string, key string").join(listed, "key").groupBy(
        "host", "path").agg(F.max(rank).alias("best")).select("host", "path", "best.rule", "best.verdict")
    return urls.join(best, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
