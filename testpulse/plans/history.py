"""How registered tests changed over time: the day their pass rate moved, and the effect of edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from testpulse.config import DEFAULT_CONFIG, Config
from testpulse.functions import columns as C
from testpulse.operators import filters as flt
from testpulse.operators.aggregates import count_where


def _daily_counts(runs: DataFrame, config: Config) -> DataFrame:
    """Passed and all counted runs per ``(testcase_uuid, datestr)``."""
    counted = flt.require_keys(flt.counted_runs(runs, config), ["msg.testcase_uuid"], non_empty=True)
    return counted.groupBy(F.col("msg.testcase_uuid").alias("testcase_uuid"), "datestr").agg(
        count_where(F.col("msg.status") == config.passed_status).alias("passed"), F.count(F.lit(1)).alias("total"))


def reliability_shifts(runs: DataFrame, registry: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per registered version: the day on which its pass rate changed most, with the rates around it.

    Every day with runs, except the first, splits a version's runs in two; the split with the
    greatest chi-square statistic wins, the earliest of equal ones. Versions that always pass or
    always fail have no shift. Splits are running sums over daily counts, so a version costs as
    many rows as it has days, however often it runs.
    """
    uuids = registry.select(F.col("uuid").alias("testcase_uuid")).distinct()
    daily = _daily_counts(runs, config).join(uuids, "testcase_uuid", "left_semi")
    before = Window.partitionBy("testcase_uuid").orderBy("datestr").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("testcase_uuid")
    splits = daily.select(
        "testcase_uuid", "datestr", F.sum("passed").over(before).alias("before_passed"), F.sum("total").over(before).alias("before_total"),
        F.sum("passed").over(whole).alias("passed"), F.sum("total").over(whole).alias("total"),
    ).where(F.col("before_total").isNotNull() & (F.col("passed") > 0) & (F.col("passed") < F.col("total")))
    splits = splits.withColumns({"after_passed": F.col("passed") - F.col("before_passed"), "after_total": F.col("total") - F.col("before_total")})
    # p*g - f*q, with runs passed (p, q) and failed (f, g) before and after.
    cross = F.col("before_passed") * (F.col("after_total") - F.col("after_passed")) - (
        F.col("before_total") - F.col("before_passed")) * F.col("after_passed")
    chi_square = F.col("total") * cross.cast("double") * cross / (
        F.col("before_total").cast("double") * F.col("after_total") * F.col("passed") * (F.col("total") - F.col("passed")))
    splits = splits.where(cross != 0).select(
        "*", chi_square.alias("chi_square"), (cross.cast("decimal(19,0)") * cross.cast("decimal(19,0)")).alias("square"),
        (F.col("before_total") * F.col("after_total")).cast("decimal(18,0)").alias("sizes"))
    # Within a version only square / sizes differs. Doubles can differ for equal quotients; whole part and rest don't.
    whole_part = F.call_function("div", F.col("square"), F.col("sizes"))
    rest = (F.col("square") - whole_part * F.col("sizes")).cast("decimal(18,0)") / F.col("sizes")
    ranked = splits.select("testcase_uuid", F.struct(
        (-whole_part).alias("whole"), (-rest).alias("rest"), "datestr", "before_passed", "before_total", "after_passed", "after_total",
        "chi_square").alias("split"))
    best = ranked.groupBy("testcase_uuid").agg(F.min("split").alias("s"))
    return best.select(
        "testcase_uuid", F.col("s.datestr").alias("shift_day"), "s.before_passed", "s.before_total", C.percent("s.before_passed", "s.before_total").alias("before_rate"),
        "s.after_passed", "s.after_total", C.percent("s.after_passed", "s.after_total").alias("after_rate"), "s.chi_square")


def reliability_by_version(runs: DataFrame, cases: DataFrame, registry: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Pass rate of every version of each registered test, next to that of the version before it.

    Versions are numbered in the order in which the change log first names them, also those that
    never ran; ``previous_rate`` is that of the nearest earlier version with runs. ``registered``
    tells the version that the suite's reports look at. URIs compare ignoring case.
    """
    uris = registry.select("suite", F.lower("uri").alias("test_uri")).distinct()
    versions = cases.where(F.col("msg.uuid") != "").groupBy(
        F.lower("msg.uri").alias("test_uri"), F.col("msg.uuid").alias("testcase_uuid")).agg(F.min("datestr").alias("first_day"))
    versions = versions.join(uris.select("test_uri").distinct(), "test_uri", "left_semi")
    by_age = Window.partitionBy("test_uri").orderBy("first_day", "testcase_uuid")
    versions = versions.withColumn("version", F.row_number().over(by_age))
    counts = flt.counted_runs(runs, config).groupBy(F.col("msg.testcase_uuid").alias("testcase_uuid")).agg(
        count_where(F.col("msg.status") == config.passed_status).alias("passed"), F.count(F.lit(1)).alias("total"))
    rates = versions.join(counts, "testcase_uuid").withColumn("pass_rate", C.percent("passed", "total"))
    rates = rates.withColumn("previous_rate", F.lag("pass_rate").over(Window.partitionBy("test_uri").orderBy("version")))
    known = registry.select("suite", F.lower("uri").alias("test_uri"), F.col("uuid").alias("testcase_uuid"), F.lit(True).alias("registered")).distinct()
    return rates.join(uris, "test_uri").join(known, ["suite", "test_uri", "testcase_uuid"], "left").select(
        "suite", "test_uri", "testcase_uuid", "version", "first_day", "passed", "total", "pass_rate", "previous_rate",
        F.coalesce("registered", F.lit(False)).alias("registered"))
