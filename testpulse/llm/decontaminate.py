"""Find benchmark questions in documents, also with other numbers, names or units put in.

Texts become templates: numbers, names and units turn into typed placeholders. Windows of a template
are joined by hash with those of the benchmark. Windows that lie at the same distance belong to one
copy, and a copy counts only if the same benchmark value always stands for the same new value.

A capital at the start of a sentence may or may not begin a name. Windows with such words are hashed
both ways, and a copy counts if it holds with or without those that take them for names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from testpulse.llm import bloom
from testpulse.llm.hashing import run_hashes, word_hashes
from testpulse.llm.tables import stored

_TOKEN = re.compile(r"\d+(?:[.,]\d+)*|[^\W\d]+")
_NUMBER = re.compile(r"\d+(?:[.,]\d+)*")
# The last two ranges are Osage and Adlam.
_CAPITALS = "".join(c for c in map(chr, range(1 << 16)) if c.isupper() and c.isalpha()) + "\U000104B0-\U000104D3\U0001E900-\U0001E921"
# Capitalised words that don't start a sentence.
_NAME = re.compile(rf"(?<=[^\W_][ ,;:])[{_CAPITALS}][^\W\d]*|(?<=[,;:] )[{_CAPITALS}][^\W\d]*")
_UNIT = re.compile(r"(?<=0 )(?ai:mm|cm|m|km|mg|g|kg|ml|l|s|min|h|inches|feet|miles|pounds|ounces|"
                   r"metres|meters|grams|litres|liters|seconds|minutes|hours|days|weeks|years|dollars|euros)\b")
# Letters of no living alphabet's words stand for a name and a unit, a zero for a number.
_NAME_MARK, _UNIT_MARK, _NUMBER_MARK = "ʘ", "ǂ", "0"
_MARKS = word_hashes([x.encode() for x in (_NAME_MARK, _UNIT_MARK, _NUMBER_MARK)])


def _marked(text: str) -> list[str]:
    """The text's words as they are written, with placeholders."""
    return _TOKEN.findall(_UNIT.sub(_UNIT_MARK, _NUMBER.sub(_NUMBER_MARK, _NAME.sub(_NAME_MARK, text))))


class _Numbers(dict):
    """A number for each word, in the order in which they come up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def _numbered(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The words of each text by number; by number, the hash of each word in lower case and whether it has a capital."""
    numbers = _Numbers()
    found = [np.fromiter(map(numbers.__getitem__, _marked(text)), np.int32) for text in texts]
    return (found, word_hashes([x.lower().encode() for x in numbers]),
            np.fromiter((x[0].isupper() for x in numbers), bool, len(numbers)))


def _may_match(numbered: list[np.ndarray], hash_of: np.ndarray, capital: np.ndarray, lengths: list[int], listed: np.ndarray) -> np.ndarray:
    """Positions of the texts with a window that may be listed, found in all texts at once."""
    numbers, ends = np.concatenate(numbered), np.cumsum([len(x) for x in numbered])
    plain = hash_of[numbers]
    at = [np.flatnonzero(bloom.may_contain(listed, run_hashes(values, width)))
          for values in (plain, np.where(capital[numbers], _MARKS[0], plain)) for width in lengths]
    return np.unique(np.searchsorted(ends, np.concatenate(at), "right"))


def _windows(words: int, lengths: list[int], listed: np.ndarray | None, verbatim: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 1000) for whole in batches for at in range(0, whole.num_rows, 1000)):
            ids, hashes, places, slots, totals, initials, exacts = [], [], [], [], [], [], []
            # The lower case of the first would be two characters; that of the second is an ASCII letter.
            texts = [(text or "").replace("İ", "I").replace("\u212A", "K") for text in batch.column(1).to_pylist()]
            numbered, hash_of, capital = _numbered(texts)
            every = listed is None or verbatim
            for row in range(len(texts)) if every else _may_match(numbered, hash_of, capital, lengths, listed).tolist():
                text, plain, first, real = texts[row], hash_of[numbered[row]], capital[numbered[row]], None
                before = np.r_[0, np.cumsum(first)]

                def keep(at: int, window: int, total: int, values: list, initial: bool = False, exact: bool = False) -> None:
                    ids.append(row)
                    places.append(at)
                    hashes.append(window)
                    totals.append(total)
                    initials.append(initial)
                    slots.append(values)
                    exacts.append(exact)

                for width in lengths or [min(words, len(plain))]:
                    if not 0 < width <= len(plain):
                        continue
                    total = None
                    for values in [plain, np.where(first, _MARKS[0], plain)] if first.any() else [plain]:
                        literal = np.r_[0, np.cumsum(~np.isin(values, _MARKS))]
                        found = run_hashes(values, width)
                        good = 2 * (literal[width:] - literal[:-width]) >= width  # mostly words, not placeholders
                        if values is plain:
                            total = int(good.sum())
                        else:
                            good &= before[width:] > before[:-width]
                        if listed is not None:
                            good &= bloom.may_contain(listed, found)
                        if good.any():
                            real = real or _TOKEN.findall(text)
                        for at in np.flatnonzero(good).tolist():
                            keep(at, found[at], total, [real[i].lower() if literal[i] == literal[i + 1] else None for i in range(at, at + width)],
                                 initial=values is not plain)
                    # A text of hardly anything but values is only known by the values themselves.
                    if verbatim if listed is not None else not total:
                        real = real or _TOKEN.findall(text)
                        marked = np.isin(plain, _MARKS)
                        exact = plain.copy()
                        exact[marked] = word_hashes([real[i].lower().encode() for i in np.flatnonzero(marked)])
                        found = run_hashes(exact, width)
                        most = np.r_[0, np.cumsum(marked)]
                        good = 2 * (most[width:] - most[:-width]) > width
                        total = int(good.sum())
                        if listed is not None:
                            good &= bloom.may_contain(listed, found)
                        for at in np.flatnonzero(good).tolist():
                            keep(at, found[at], total, [None] * width, exact=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(ids, pa.int64())), pa.array(np.array(hashes, np.uint64).view(np.int64)),
                 pa.array(places, pa.int64()), pa.array(slots, pa.list_(pa.string())), pa.array(totals, pa.int64()),
                 pa.array(initials, pa.bool_()), pa.array(exacts, pa.bool_())],
                ["id", "window", "place", "slots", "total", "initials", "exact"])

    return run


def contaminated(docs: DataFrame, benchmark: DataFrame, words: int = 8, share: float = 0.5, enough: int = 6) -> DataFrame:
    """``(doc_id, item_id, matched, item_windows, reworded)`` per document and benchmark item found in it.

    An item is found where ``share`` of its windows of ``words`` words, or ``enough`` of them, match
    in one copy. ``reworded`` tells whether values differ. Items shorter than a window are one window;
    those of fewer than four words, null and empty texts match nothing. Items that are mostly numbers, names
    and units are found only with the same values. Null ids are ignored, and rows
    with the same id count as one document.
    """
    def windows(table: DataFrame, key: str, lengths: list[int], listed: np.ndarray | None, verbatim: bool) -> DataFrame:
        kind = table.schema[key].dataType.simpleString()
        return table.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), "text").mapInArrow(
            _windows(words, lengths, listed, verbatim), f"id {kind}, window bigint, place bigint, slots array<string>, total bigint, initials boolean, exact boolean")

    items = stored(windows(benchmark, "item_id", [], None, True).where(F.size("slots") >= min(4, words)).toDF(
        "item_id", "window", "item_place", "item_slots", "item_windows", "item_initials", "item_exact").distinct(), "items")
    lengths = [r[0] for r in items.select(F.size("item_slots")).distinct().collect()]  # at most `words` of them
    if not lengths:
        lengths = [words]
    verbatim = not items.where("item_exact").isEmpty()
    found = windows(docs, "doc_id", lengths, bloom.build(items.select("window")), verbatim).drop("total", "exact").withColumnRenamed("id", "doc_id")
    pairs = F.filter(F.arrays_zip("item_slots", "slots"), lambda x: x["item_slots"].isNotNull())
    copies = found.join(items, "window").groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).agg(
        F.max("item_windows").alias("item_windows"), F.array(*[F.struct(
            F.size(F.collect_set(F.when(taken, F.col("item_place")))).cast("long").alias("matched"),
            F.array_distinct(F.flatten(F.collect_set(F.when(taken, pairs)))).alias("values")) for taken in (
                ~(F.col("initials") | F.col("item_initials")), F.lit(True))]).alias("ways")).select(
        "doc_id", "item_id", "item_windows", F.inline("ways"))
    consistent = F.size(F.array_distinct("values.item_slots")) == F.size("values")
    return copies.where(consistent & ((F.col("matched") >= enough) | (F.col("matched") >= share * F.col("item_windows")))).groupBy(
        "doc_id", "item_id").agg(F.max("matched").alias("matched"), F.max("item_windows").alias("item_windows"),
                                 F.max(F.exists("values", lambda x: x["item_slots"] != x["slots"])).alias("reworded"))
