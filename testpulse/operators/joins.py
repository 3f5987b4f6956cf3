"""Joins between the logs, the registry and the catalogue.

No join here carries a broadcast hint. Registry and catalogue sides are small in practice but
grow with the number of tests, so the choice is left to adaptive execution, which measures
the side at run time and broadcasts it only under ``spark.sql.autoBroadcastJoinThreshold``,
falling back to a sort-merge join (with skew splitting) beyond it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from testpulse.config import DEFAULT_CONFIG, Config
from testpulse.operators.filters import date_range, exclude_test_only, first_service
from testpulse.operators.filters import for_suite as _for_suite


def registered_uuids(registry: DataFrame, suite: str | None) -> DataFrame:
    """Distinct ``(suite, uuid)`` pairs of the registry, for one suite or all."""
    return _for_suite(registry, suite).select("suite", "uuid").distinct()


def registered_uris(registry: DataFrame, suite: str | None) -> DataFrame:
    """Distinct ``(suite, uri)`` pairs of the registry, for one suite or all."""
    return _for_suite(registry, suite).select("suite", "uri").distinct()


def registry_uri_map(registry: DataFrame, suite: str | None = None) -> DataFrame:
    """One URI per ``(suite, uuid)``: the URI of the newest registry row.

    Newest means the greatest ``(last_updated, uri)``, a NULL ``last_updated`` ranking below
    every timestamp and the URI breaking ties by code point. Repeated rows change nothing.
    """
    order = F.struct(
        F.col("last_updated").isNotNull().alias("has_time"),
        F.col("last_updated").alias("time"),
        F.col("uri").alias("uri"),
    )
    return (
        _for_suite(registry, suite)
        .groupBy("suite", "uuid")
        .agg(F.max(order).alias("_newest"))
        .select("suite", "uuid", F.col("_newest.uri").alias("uri"))
    )


def attach_uri(report: DataFrame, uri_map: DataFrame, key: str, fallback=None, name: str = "test_uri") -> DataFrame:
    """Add the registry URI of each row's version; rows without one get ``fallback``.

    ``uri_map`` has ``uuid`` and ``uri`` (one row per uuid, e.g. from
    :func:`registry_uri_map` for one suite). ``fallback`` is a column or literal, such as the
    version id itself or ``'unknown'``.
    """
    m = uri_map.select(F.col("uuid").alias("_map_uuid"), F.col("uri").alias("_map_uri"))
    joined = report.join(m, F.col(key) == F.col("_map_uuid"), "left")
    value = F.col("_map_uri") if fallback is None else F.coalesce(F.col("_map_uri"), fallback)
    return joined.withColumn(name, value).drop("_map_uuid", "_map_uri")


def resolve_uris(members: DataFrame, versions: DataFrame, member_key: str = "test_uri") -> DataFrame:
    """Match tracker URIs to versions ignoring case; the tracker's spelling is kept.

    ``versions`` has ``uuid`` and ``uri``. Case variants fan out, as an inner join does.
    """
    v = versions.select("uuid", F.lower("uri").alias("_lower_uri"))
    return members.join(v, F.lower(member_key) == F.col("_lower_uri"), "inner").drop("_lower_uri")


def runs_with_pipelines(
    runs: DataFrame, pipelines: DataFrame, start: date | None, end: date | None, excluded_service: str
) -> DataFrame:
    """Pair runs with the change events of their pipeline, both within ``[start, end]``.

    Only events whose first changed service exists and is not ``excluded_service`` pair;
    repeated runs or events multiply, as in an inner join.
    """
    events = exclude_test_only(date_range(pipelines, start, end), excluded_service).select(
        F.col("datestr").alias("event_datestr"),
        F.col("msg.pipelinerun.uuid").alias("_pipeline_uuid"),
        first_service("msg.pipelinerun.changeScope.services").alias("first_service"),
    )
    r = date_range(runs, start, end)
    return r.join(events, F.col("msg.pipelinerun_uuid") == F.col("_pipeline_uuid"), "inner").drop("_pipeline_uuid")


def latest_run_rows(
    runs: DataFrame, floor: date, config: Config = DEFAULT_CONFIG, until: date | None = None
) -> DataFrame:
    """Every run row (any runner, any day) at the time of its version's newest gated run.

    The newest time per version is taken over the counted runner's runs on or after
    ``floor`` (and on or before ``until`` when given, to replay a past day). The rejoin is on
    ``(uuid, ts)`` rather than on the uuid alone, so a version that owns a large share of the
    log spreads over many join partitions instead of one.
    """
    newest = (
        date_range(runs, floor, until)
        .where((F.col("msg.runner") == config.runner) & F.col("msg.testcase_uuid").isNotNull())
        .groupBy(F.col("msg.testcase_uuid").alias("_uuid"))
        .agg(F.max("ts").alias("_ts"))
    )
    return runs.join(
        newest, (F.col("msg.testcase_uuid") == F.col("_uuid")) & (F.col("ts") == F.col("_ts")), "inner"
    ).drop("_uuid", "_ts")
