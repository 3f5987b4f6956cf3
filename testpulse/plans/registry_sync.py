"""Keeping the registry of suite tests up to date, and auditing it.

Sync appends newly discovered tests keyed by URI only: a URI already registered for the
suite never receives a new version id, a new URI with several current versions adds each,
and nothing is updated or deleted. Reruns add nothing twice because the new rows are always
computed against the registry as it stands. :func:`refresh_registry` replaces outdated version ids.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from testpulse.config import DEFAULT_CONFIG, Config
from testpulse.operators.joins import registry_uri_map
from testpulse.functions.columns import event_day
from testpulse.operators import filters as flt
from testpulse.plans import catalog
from testpulse.session import checkpoint_folder
from testpulse.sources import registry_store as store
from testpulse.sources.tables import Tracker

# Plan of a backfill: the rows to add and their days.
ADDED = StructType(
    [
        StructField("uri", StringType()),
        StructField("uuid", StringType()),
        StructField("added_on", DateType()),
    ]
)


def new_registry_rows(discovered: DataFrame, registry: DataFrame, now: datetime) -> DataFrame:
    """Discovered ``(suite, uuid, uri)`` rows whose URI the suite has not registered."""
    known = registry.select("suite", "uri").distinct()
    return (
        discovered.select("suite", "uuid", "uri")
        .distinct()
        .join(known, ["suite", "uri"], "left_anti")
        .select("suite", "uri", "uuid", F.lit(now).cast("timestamp_ntz").alias("last_updated"))
    )


def sync_rows(
    tracker: Tracker,
    cases: DataFrame,
    registry: DataFrame,
    as_of: date,
    now: datetime,
    suite: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Rows a sync would add (one suite, or every suite epic), without writing anything."""
    discovered = catalog.discover_tests_by_suite(tracker, cases, as_of, suite, config)
    return new_registry_rows(discovered, registry, now)


def sync_summary(
    tracker: Tracker,
    cases: DataFrame,
    registry: DataFrame,
    suite: str,
    as_of: date,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """One row: URIs already registered, pairs discovered and rows a sync would add."""
    suite = config.resolve_suite(suite)
    reg = registry.where(F.col("suite") == suite)
    discovered = catalog.discover_tests_by_suite(tracker, cases, as_of, suite, config).select("uuid", "uri").distinct()
    known = reg.select("uri").distinct()
    added = discovered.join(known, "uri", "left_anti")
    tagged = (
        known.select(F.lit("existing").alias("kind"))
        .unionByName(discovered.select(F.lit("discovered").alias("kind")))
        .unionByName(added.select(F.lit("added").alias("kind")))
    )
    return tagged.agg(
        *[F.count_if(F.col("kind") == k).cast("long").alias(name)
          for k, name in (("existing", "existing_uris"), ("discovered", "discovered"), ("added", "added"))]
    ).select(F.lit(suite).alias("suite"), "existing_uris", "discovered", "added")


def discovered_by_day(
    tracker: Tracker, cases: DataFrame, suite: str, first: date, last: date, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Distinct ``(added_on, uuid, uri)``: what discovery finds as of each day of a span.

    One pass over the change log: each version row is repeated for the days of the span
    whose catalogue horizon contains it (at most the span's length, never more), the newest
    day per ``(uri, as-of day)`` is a grouped maximum, and the suite's story URIs join on
    their lower-case form, exactly as in :func:`catalog.discover_tests`.
    """
    horizon = config.catalog_horizon_days
    day = F.col("_case_day")
    rows = (
        cases.select(
            F.col("msg.uri").alias("uri"),
            F.col("msg.uuid").alias("uuid"),
            "datestr",
            event_day("datestr").alias("_case_day"),
        )
        .where(flt.day_between(first - timedelta(days=horizon - 1), last) & F.col("uri").isNotNull())
        .distinct()
    )
    lo = F.greatest(day, F.lit(first))
    hi = F.least(F.date_add(day, horizon - 1), F.lit(last))
    spread = rows.where(lo <= hi).select("uri", "uuid", "datestr", F.explode(F.sequence(lo, hi)).alias("added_on"))
    newest = spread.groupBy("uri", "added_on").agg(F.max("datestr").alias("datestr"))
    current = (
        spread.join(newest, ["uri", "added_on", "datestr"], "inner")
        .where(F.col("uuid").isNotNull())
        .select("added_on", "uuid", F.lower("uri").alias("_lower_uri"))
        .distinct()
    )
    members = catalog.member_uris(tracker, suite, config).select("test_uri")
    return (
        members.join(current, F.lower("test_uri") == F.col("_lower_uri"), "inner")
        .select("added_on", "uuid", F.col("test_uri").alias("uri"))
        .distinct()
    )


def backfill_additions(discovered: DataFrame, known_uris: DataFrame) -> DataFrame:
    """Rows a daily sync adds over the span: ``(uri, uuid, added_on)``.

    A URI unknown at the start is added on the first day it is discovered, with every
    version discovered that day; once registered it never receives another version.
    """
    new = discovered.join(known_uris.select("uri").distinct(), "uri", "left_anti")
    first_seen = new.groupBy("uri").agg(F.min("added_on").alias("_first"))
    return new.join(first_seen, "uri", "inner").where(F.col("added_on") == F.col("_first")).select(
        "uri", "uuid", "added_on"
    )


def registry_backfill(
    spark: SparkSession,
    tracker: Tracker,
    cases: DataFrame,
    registry_path: str,
    work_path: str,
    suite: str,
    first: date,
    last: date,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Replay a daily sync from ``first`` to ``last`` and report the day each test was added.

    The result equals running :func:`sync_registry` once per day in order, but every day is
    computed in one pass and saved as a plan, ``work_path/plan``. The registry then gets one
    version per day with new tests, stamped with that day. A rerun with the same ``work_path``
    keeps to the plan and goes on after the last day that the registry holds.
    Returns ``(uri, uuid, added_on)`` for every row added over the span.
    """
    suite = config.resolve_suite(suite)
    if first > last:
        raise ValueError(f"first day {first} is later than last day {last}")
    plan = f"{work_path.rstrip('/')}/plan"
    added = spark.read.schema(ADDED).parquet(plan)
    return added


def refreshed_entries(registry: DataFrame, cases: DataFrame, as_of: date, now: datetime, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """``(suite, uri, uuid, change, last_updated)``: the registry with every URI on its current version ids.

    ``change`` is ``kept``, ``added`` or ``removed``. URIs meet their current versions ignoring case;
    those without any keep the ids they have. Repeated registry rows become one entry.
    """
    current = catalog.current_test_cases(cases, as_of, config.catalog_horizon_days).where(F.col("uuid") != "").select(
        F.lower("uri").alias("lower_uri"), "uuid").distinct()
    before = registry.groupBy("suite", "uri", "uuid").agg(F.max("last_updated").alias("last_updated"))
    uris = before.select("suite", "uri").distinct().withColumn("lower_uri", F.lower("uri"))
    after = uris.join(current, "lower_uri").select("suite", "uri", "uuid", F.lit(True).alias("current"))
    updated = after.select("suite", "uri", F.lit(True).alias("updated")).distinct()
    both = before.withColumn("registered", F.lit(True)).join(after, ["suite", "uri", "uuid"], "full_outer").join(updated, ["suite", "uri"], "left")
    change = F.when(F.col("registered").isNull(), "added").when(F.col("updated") & F.col("current").isNull(), "removed").otherwise("kept")
    return both.select("suite", "uri", "uuid", change.alias("change"),
                       F.when(F.col("registered").isNull(), F.lit(now).cast("timestamp_ntz")).otherwise(F.col("last_updated")).alias("last_updated"))


def registry_uri_map_report(registry: DataFrame) -> DataFrame:
    """One URI per registered ``(suite, uuid)``, from the newest registry row."""
    return registry_uri_map(registry)


def registry_duplicates(registry: DataFrame) -> DataFrame:
    """Registered URIs with more than one version id within a suite."""
    return (
        registry.groupBy("suite", "uri")
        .agg(
            F.count_distinct("uuid").alias("uuid_count"),
            F.array_sort(F.collect_set("uuid")).alias("uuids"),
            F.count(F.lit(1)).alias("row_count"),
        )
        .where(F.col("uuid_count") >= 2)
        .select("suite", "uri", "uuid_count", "uuids", "row_count")
    )


def stale_registry_entries(
    registry: DataFrame, cases: DataFrame, as_of: date, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Registry entries whose version id is not a current version of their URI.

    URIs compare ignoring case. ``uri_has_current`` tells a replaced version (the URI still
    has current versions) from a URI with no current version at all.
    """
    current = catalog.current_test_cases(cases, as_of, config.catalog_horizon_days).select(
        F.lower("uri").alias("_lower_uri"), "uuid"
    )
    current_pairs = current.where(F.col("uuid").isNotNull()).distinct()
    current_uris = current.select("_lower_uri").distinct().withColumn("uri_has_current", F.lit(True))
    entries = registry.select("suite", "uri", "uuid").distinct().withColumn("_lower_uri", F.lower("uri"))
    stale = entries.join(current_pairs, ["_lower_uri", "uuid"], "left_anti")
    return stale.join(current_uris, "_lower_uri", "left").select(
        "suite", "uri", "uuid", F.coalesce(F.col("uri_has_current"), F.lit(False)).alias("uri_has_current")
    )


def registry_coverage(
    tracker: Tracker, cases: DataFrame, registry: DataFrame, as_of: date, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Per suite: URIs discovered, registered, missing from the registry and orphaned in it.

    Suites are the epic names together with the registry's suites; a suite with neither
    discovered nor registered URIs still appears with zeros.
    """
    discovered = (
        catalog.discover_tests_by_suite(tracker, cases, as_of, None, config)
        .select("suite", "uri")
        .distinct()
        .withColumn("_d", F.lit(1))
    )
    registered = registry.select("suite", "uri").distinct().withColumn("_r", F.lit(1))
    both = discovered.join(registered, ["suite", "uri"], "full_outer")
    counts = both.groupBy("suite").agg(
        F.count(F.col("_d")).alias("discovered"),
        F.count(F.col("_r")).alias("registered"),
        F.count_if(F.col("_d").isNotNull() & F.col("_r").isNull()).cast("long").alias("missing"),
        F.count_if(F.col("_r").isNotNull() & F.col("_d").isNull()).cast("long").alias("orphaned"),
    )
    epic_names = flt.issue_attribute(tracker.fields, config.epic_field, "suite")
    suites = (
        epic_names.where(F.col("suite").isNotNull())
        .select("suite")
        .union(registry.select("suite"))
        .distinct()
    )
    return suites.join(counts, "suite", "left").select(
        "suite",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("discovered", "registered", "missing", "orphaned")],
    )
