"""What the tracker probably means where a story's test URI leads nowhere.

Misspelt URIs are found through an index instead of comparing every pair: two edits leave most pieces of a
text as they were, so a URI close to another shares one of any nine pieces of four characters, at most two
places further left or right. The nine that fewest URIs have are looked up, and the exact number of edits is
computed for what they find.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from testpulse.config import DEFAULT_CONFIG, Config
from testpulse.operators import filters as flt
from testpulse.plans import catalog
from testpulse.sources.tables import Tracker

EDITS = 2
PIECE = 4
# An edit changes the pieces that hold its character.
_LOOKED_UP = EDITS * PIECE + 1
_SHORTEST_INDEXED = _LOOKED_UP + PIECE - 1


def _pieces(text: str) -> Column:
    """All runs of :data:`PIECE` characters of a text at least that long."""
    return F.transform(F.sequence(F.lit(1), F.length(text) - PIECE + 1), lambda i: F.substring(F.col(text), i, F.lit(PIECE)))


def _shortened(text: str) -> Column:
    """The text itself and all texts with one character less."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.left(F.col(text), i - 1), F.substring(F.col(text), i + 1, F.length(text))))
    return F.when(F.length(text) == 0, F.array(text)).otherwise(F.array_distinct(F.concat(F.array(text), shorter)))


def _share_a_piece(texts: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of ``texts`` with at least twelve characters and ``known`` texts that may be close to them."""
    index = known.where(F.length("known") >= PIECE).select("known", F.posexplode(_pieces("known")).alias("place", "piece"))
    pieces = texts.where(F.length("text") >= _SHORTEST_INDEXED).select("text", F.posexplode(_pieces("text")).alias("own", "piece"))
    reach = pieces.withColumn("place", F.explode(F.sequence(F.col("own") - EDITS, F.col("own") + EDITS)))
    common = index.join(reach.select("piece", "place").distinct(), ["piece", "place"], "left_semi").groupBy("piece", "place").count()
    volume = reach.join(common, ["piece", "place"], "left").groupBy("text", "own", "piece").agg(F.coalesce(F.sum("count"), F.lit(0)).alias("finds"))
    rarest = Window.partitionBy("text").orderBy("finds", "own")
    picked = volume.withColumn("rank", F.row_number().over(rarest)).where((F.col("rank") <= _LOOKED_UP) & (F.col("finds") > 0))
    return picked.withColumn("place", F.explode(F.sequence(F.col("own") - EDITS, F.col("own") + EDITS))).join(
        index, ["piece", "place"]).select("text", "known")


def _share_a_rest(texts: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of shorter ``texts`` and ``known`` ones that become equal when each loses at most two characters."""

    def rests(rows: DataFrame, name: str, longest: int) -> DataFrame:
        rows = rows.where(F.length(name) <= longest).withColumn("rest", F.col(name))
        for _ in range(EDITS):
            rows = rows.withColumn("rest", F.explode(_shortened("rest"))).distinct()
        return rows

    return rests(texts, "text", _SHORTEST_INDEXED - 1).join(rests(known, "known", _SHORTEST_INDEXED - 1 + EDITS), "rest").select("text", "known")


def closest_texts(texts: DataFrame, known: DataFrame) -> DataFrame:
    """``(text, closest, edits)`` for each of ``texts(text)`` within two edits of one of ``known(known)``.

    An edit inserts, deletes or replaces one character (code point). Of equally close ones the smallest by
    code point is taken.
    """
    texts, known = texts.where("text is not null").distinct(), known.where("known is not null").distinct()
    pairs = _share_a_piece(texts, known).union(_share_a_rest(texts, known)).distinct()
    found = pairs.withColumn("edits", F.levenshtein("text", "known", EDITS)).where(F.col("edits") >= 0)
    return found.groupBy("text").agg(F.min(F.struct("edits", "known")).alias("best")).select(
        "text", F.col("best.known").alias("closest"), "best.edits")


def story_uri_repairs(tracker: Tracker, cases: DataFrame, as_of: date, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Every suite story that discovery can't find, with the last day its test was defined or a likely URI.

    A test that was defined once was removed or has expired: ``last_defined`` says when. Otherwise the field
    may be misspelt, and ``suggested_uri`` is the current test URI closest to it, at most two edits away.
    """
    members = catalog.suite_members(tracker, None, config).where(F.col("test_uri").isNotNull() & F.col("suite").isNotNull())
    current = catalog.current_test_cases(cases, as_of, config.catalog_horizon_days).where(F.col("uuid").isNotNull()).select(
        F.lower("uri").alias("known")).distinct()
    lost = members.withColumn("lower_uri", F.lower("test_uri")).join(current, F.col("lower_uri") == F.col("known"), "left_anti").select(
        "suite", "issue_id", "issue_key", "test_uri", "lower_uri").distinct()
    defined = flt.date_range(cases, None, as_of).groupBy(F.lower("msg.uri").alias("lower_uri")).agg(F.max("datestr").alias("last_defined"))
    lost = lost.join(defined, "lower_uri", "left").withColumn("text", F.when(F.col("last_defined").isNull(), F.trim("lower_uri")))
    return lost.join(closest_texts(lost.select("text"), current), "text", "left").select(
        "suite", "issue_id", "issue_key", "test_uri", "last_defined", F.col("closest").alias("suggested_uri"), "edits")
