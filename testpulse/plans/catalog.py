"""Which tests belong to a suite: the issue tracker joined to the test-case change log.

A suite is an epic in the tracker. Its stories carry a test URI field; the change log maps
each URI to its current test-case versions. Everything here is equi-joins and aggregates on
tables that grow with the number of tests, not with the number of runs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from testpulse.config import DEFAULT_CONFIG, Config
from testpulse.functions.columns import labels_text, parent_uri
from testpulse.operators import filters as flt
from testpulse.operators.joins import resolve_uris
from testpulse.sources.tables import Tracker


def story_epics(links: DataFrame, fields: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Distinct ``(story_id, epic_name)``: each story linked from an epic, with its name.

    Repeated links add nothing; a story under two epics, or an epic with two names, gives
    several rows.
    """
    epic_links = (
        links.where(F.col("link_name") == config.link_name)
        .select("source_issue_id", "destination_issue_id")
        .distinct()
    )
    names = flt.issue_attribute(fields, config.epic_field, "epic_name")
    return (
        epic_links.join(names, F.col("source_issue_id") == F.col("issue_id"), "inner")
        .select(F.col("destination_issue_id").alias("story_id"), "epic_name")
        .distinct()
    )


def suite_members(tracker: Tracker, suite: str | None = None, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Story issues under suite epics with project, status, labels and test URI field.

    Issues whose project does not exist drop, as do issues without a test URI field; a NULL
    field value stays. One row per (epic pair, issue, field row).
    """
    pairs = story_epics(tracker.links, tracker.fields, config)
    if suite is not None:
        pairs = pairs.where(F.col("epic_name") == suite)
    uris = flt.issue_attribute(tracker.fields, config.uri_field, "test_uri")
    return (
        tracker.issues.join(pairs, F.col("issue_id") == F.col("story_id"), "inner")
        .join(tracker.projects, "project_id", "inner")
        .join(uris, "issue_id", "inner")
        .select(
            F.col("epic_name").alias("suite"),
            "issue_id",
            "issue_key",
            "status",
            "project_name",
            labels_text("labels").alias("labels_text"),
            "labels",
            "test_uri",
        )
    )


def member_uris(tracker: Tracker, suite: str | None = None, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Distinct non-NULL ``(suite, test_uri)`` of suite members, no status or label filter."""
    return (
        suite_members(tracker, suite, config)
        .where(F.col("test_uri").isNotNull())
        .select("suite", "test_uri")
        .distinct()
    )


def active_member_uris(tracker: Tracker, suite: str | None = None, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Distinct non-NULL ``(suite, test_uri)`` of active members.

    Active: status exactly the active status and no excluded label substring; NULL labels
    exclude the issue, an empty list keeps it.
    """
    members = flt.active_issues(suite_members(tracker, suite, config), config)
    return members.where(F.col("test_uri").isNotNull()).select("suite", "test_uri").distinct()


def active_issues(issues: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Issues counted as active tests: ``issue_id, issue_key, labels_text``."""
    return flt.active_issues(issues, config).select("issue_id", "issue_key", labels_text("labels").alias("labels_text"))


def issue_test_uris(fields: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """The test URI attribute as a column, one row per stored field value."""
    return flt.issue_attribute(fields, config.uri_field, "test_uri")


def current_test_cases(cases: DataFrame, as_of: date | None, horizon_days: int | None) -> DataFrame:
    """Per URI, every distinct version recorded on its newest day within the horizon.

    The horizon keeps days after ``as_of - horizon_days`` up to ``as_of``; ``None`` for both
    keeps the whole log. URIs compare exactly; NULL URIs form one group. Same-day versions all
    survive. The newest day is a grouped maximum joined back on ``(uri, day)``, which keeps a
    URI with many rows from landing in one window partition.
    """
    if as_of is not None:
        cases = flt.lookback(cases, horizon_days, as_of, inclusive=False)
    flat = cases.select(
        F.col("msg.uri").alias("uri"),
        F.col("msg.uuid").alias("uuid"),
        F.col("msg.asset_uuid").alias("asset_uuid"),
        "datestr",
    ).distinct()
    newest = flat.groupBy(F.col("uri").alias("_uri")).agg(F.max("datestr").alias("_day"))
    return flat.join(
        newest, F.col("uri").eqNullSafe(F.col("_uri")) & (F.col("datestr") == F.col("_day")), "inner"
    ).select("uri", "uuid", "asset_uuid", "datestr")


def latest_case_versions(cases: DataFrame, as_of: date, horizon_days: int) -> DataFrame:
    """Per URI, the change-log rows carrying its greatest ``updated_on`` within the horizon.

    Rows with a NULL ``updated_on`` never qualify; ties and repeated rows all appear.
    """
    rows = flt.lookback(cases, horizon_days, as_of, inclusive=False).select(
        F.col("msg.uri").alias("uri"),
        F.col("msg.uuid").alias("uuid"),
        F.col("msg.asset_uuid").alias("asset_uuid"),
        F.col("msg.updated_on").alias("updated_on"),
        "datestr",
    )
    newest = (
        rows.where(F.col("uri").isNotNull())
        .groupBy(F.col("uri").alias("_uri"))
        .agg(F.max("updated_on").alias("_updated_on"))
    )
    return rows.join(
        newest, (F.col("uri") == F.col("_uri")) & (F.col("updated_on") == F.col("_updated_on")), "inner"
    ).select("uri", "uuid", "asset_uuid", "updated_on", "datestr")


def discover_tests_by_suite(
    tracker: Tracker, cases: DataFrame, as_of: date, suite: str | None = None, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Distinct ``(suite, uuid, uri)``: current versions of every suite story's test URI.

    The story's URI and the version's URI match ignoring case (white space is kept);
    ``uri`` is the tracker's spelling. Versions come from the current catalogue.
    """
    members = member_uris(tracker, suite, config).where(F.col("suite").isNotNull())
    current = (
        current_test_cases(cases, as_of, config.catalog_horizon_days)
        .where(F.col("uuid").isNotNull())
        .select("uuid", "uri")
        .distinct()
    )
    return resolve_uris(members, current).select("suite", "uuid", F.col("test_uri").alias("uri")).distinct()


def discover_tests(
    tracker: Tracker, cases: DataFrame, suite: str, as_of: date, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Distinct ``(uuid, uri)`` of the suite's stories that resolve to current versions."""
    suite = config.resolve_suite(suite)
    return discover_tests_by_suite(tracker, cases, as_of, suite, config).select("uuid", "uri")


def discover_active_tests(
    tracker: Tracker, cases: DataFrame, suite: str, as_of: date, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Stricter discovery: active stories matched exactly to their newest versions by update.

    One row per qualifying change-log row, so ties and repeated rows all appear.
    """
    suite = config.resolve_suite(suite)
    active = active_member_uris(tracker, suite, config).select(F.col("test_uri").alias("_active_uri"))
    latest = latest_case_versions(cases, as_of, config.active_catalog_horizon_days)
    return latest.join(active, F.col("uri") == F.col("_active_uri"), "left_semi").select("uuid", "uri")


def unresolved_stories(
    tracker: Tracker, cases: DataFrame, suite: str, as_of: date, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Suite stories whose test URI matches no current version, even ignoring case."""
    suite = config.resolve_suite(suite)
    members = suite_members(tracker, suite, config).where(F.col("test_uri").isNotNull())
    current = (
        current_test_cases(cases, as_of, config.catalog_horizon_days)
        .where(F.col("uuid").isNotNull())
        .select(F.lower("uri").alias("_lower_uri"))
        .distinct()
    )
    return (
        members.join(current, F.lower("test_uri") == F.col("_lower_uri"), "left_anti")
        .select("issue_id", "issue_key", "test_uri")
        .distinct()
    )


def test_inventory(
    fields: DataFrame, cases: DataFrame, registry: DataFrame, runs: DataFrame, probes: DataFrame, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Every test URI that any source knows: where it is tracked and registered, when last defined, run and probed.

    URIs compare ignoring case. A run belongs to every URI that the change log or the registry pairs with
    its version id. Both logs are reduced to one row per id or URI before any join.
    """
    text = F.col("test_uri")
    stories = flt.issue_attribute(fields, config.uri_field, "uri").select(F.lower("uri").alias("test_uri"), F.col("issue_id").alias("story"))
    defined = cases.select(F.lower("msg.uri").alias("test_uri"), F.col("msg.uuid").alias("uuid"), F.col("datestr").alias("last_defined"))
    registered = registry.select(F.lower("uri").alias("test_uri"), "uuid", "suite")
    pairs = defined.select("test_uri", "uuid").union(registered.select("test_uri", "uuid")).where(F.col("uuid") != "").distinct()
    ran = flt.counted_runs(runs, config).groupBy(F.col("msg.testcase_uuid").alias("uuid")).agg(F.max("datestr").alias("last_run"))
    probed = probes.groupBy(F.lower(parent_uri("msg.traitsmap.test")).alias("test_uri")).agg(F.max("datestr").alias("last_probe"))
    facts = (
        stories.distinct()
        .unionByName(defined.groupBy("test_uri").agg(F.max("last_defined").alias("last_defined")), allowMissingColumns=True)
        .unionByName(registered.select("test_uri", "suite").distinct(), allowMissingColumns=True)
        .unionByName(pairs.join(ran, "uuid").select("test_uri", "last_run"), allowMissingColumns=True)
        .unionByName(probed, allowMissingColumns=True)
    )
    return facts.where(text.isNotNull() & (text != "")).groupBy("test_uri").agg(
        F.count("story").alias("stories"), F.count("suite").alias("suites"), F.max("last_defined").alias("last_defined"),
        F.max("last_run").alias("last_run"), F.max("last_probe").alias("last_probe"))


def current_unsound_inputs(
    tracker: Tracker, cases: DataFrame, suite: str, as_of: date, config: Config = DEFAULT_CONFIG
) -> tuple[DataFrame, DataFrame]:
    """Current versions with a ``test`` URI prefix, and the suite's member URIs."""
    suite = config.resolve_suite(suite)
    current = flt.uri_prefix(current_test_cases(cases, as_of, config.catalog_horizon_days), config.test_uri_prefix)
    return current, member_uris(tracker, suite, config)
