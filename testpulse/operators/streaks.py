"""Longest and trailing runs of failures over an ordered sequence, computed in bounded pieces.

A sequence of pass/fail events is summarised per segment by five numbers: ``n`` (events),
``all_fail``, ``prefix`` (failures before the first pass), ``suffix`` (failures after the last
pass) and ``best`` (longest run of failures). Summaries of consecutive segments combine into
the summary of their concatenation, so a long sequence is summarised bottom-up: events into
seconds, seconds into hours, hours into days, days into the whole history. Each step orders
at most the segments of one parent (60 seconds... 24 hours... the days of the history), so
no task ever orders a whole history, however many events one key owns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUMMARY = ["n", "all_fail", "prefix", "suffix", "best"]


def event_summary(failed: Column) -> list[Column]:
    """Summary columns of a single event."""
    f = failed.cast("long")
    return [
        F.lit(1).cast("long").alias("n"),
        failed.alias("all_fail"),
        f.alias("prefix"),
        f.alias("suffix"),
        f.alias("best"),
    ]


def combine(segments: DataFrame, parent: list[str], order: list[str]) -> DataFrame:
    """Combine ordered segment summaries into one summary per ``parent`` key.

    Segments are cut at the segments that contain a pass ("breaks"). A run of failures that
    crosses segments starts in the suffix of one break, covers every all-failed segment after
    it and ends in the prefix of the next break (or at the end).
    """
    w = Window.partitionBy(*parent).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    is_break = ~F.col("all_fail")
    marked = segments.withColumn("_m", F.coalesce(F.sum(is_break.cast("long")).over(w), F.lit(0)))
    groups = marked.groupBy(*parent, "_m").agg(
        F.sum(F.when(F.col("all_fail"), F.col("n")).otherwise(F.lit(0))).alias("_fail_run"),
        F.max(F.when(is_break, F.col("prefix"))).alias("_break_prefix"),
        F.max(F.when(is_break, F.col("suffix"))).alias("_break_suffix"),
        F.max("best").alias("_best"),
        F.sum("n").alias("_n"),
    )
    by_group = Window.partitionBy(*parent).orderBy("_m")
    groups = groups.withColumn(
        "_carry", F.coalesce(F.lag("_break_suffix").over(by_group), F.lit(0).cast("long"))
    ).withColumn(
        "_chain", F.col("_carry") + F.col("_fail_run") + F.coalesce(F.col("_break_prefix"), F.lit(0).cast("long"))
    )
    tail = F.when(F.col("_break_prefix").isNull(), F.col("_carry") + F.col("_fail_run")).otherwise(
        F.col("_break_suffix")
    )
    return groups.groupBy(*parent).agg(
        F.sum("_n").alias("n"),
        (F.max(F.col("_break_prefix").isNotNull().cast("int")) == 0).alias("all_fail"),
        F.max(F.when(F.col("_m") == 0, F.col("_chain"))).alias("prefix"),
        F.max_by(tail, F.col("_m")).alias("suffix"),
        F.greatest(F.max("_best"), F.max("_chain")).alias("best"),
    )
