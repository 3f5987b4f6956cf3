"""Declared schemas of the input tables.

Logs are read with these schemas and never inferred, so that a partition column such as
``datestr`` stays text and a missing optional field reads as NULL instead of failing.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _s(*fields: StructField) -> StructType:
    return StructType(list(fields))


def _f(name: str, dtype, nullable: bool = True) -> StructField:
    return StructField(name, dtype, nullable)


TEST_RUN_MSG = _s(
    _f("testcase_uuid", StringType()),
    _f("pipelinerun_uuid", StringType()),
    _f("runner", StringType()),
    _f("status", StringType()),
    _f("test_stability_type", StringType()),
    _f("reliability_pct", DoubleType()),
    _f("test_scopes", StringType()),
    _f("test_run_error_results", StringType()),
    _f("stdout_uri", StringType()),
    _f("stderr_uri", StringType()),
    _f("service_routing_health_level", IntegerType()),
    _f("tenancy", StringType()),
)

TEST_RUNS = _s(_f("datestr", StringType()), _f("ts", TimestampNTZType()), _f("msg", TEST_RUN_MSG))

PROBE_RESULTS = _s(
    _f("datestr", StringType()),
    _f(
        "msg",
        _s(
            _f("starttime", TimestampNTZType()),
            _f(
                "traitsmap",
                _s(_f("test", StringType()), _f("city", StringType()), _f("result", StringType())),
            ),
        ),
    ),
)

TEST_CASES = _s(
    _f("datestr", StringType()),
    _f(
        "msg",
        _s(
            _f("uuid", StringType()),
            _f("asset_uuid", StringType()),
            _f("uri", StringType()),
            _f("updated_on", LongType()),
        ),
    ),
)

PIPELINE_RUNS = _s(
    _f("datestr", StringType()),
    _f(
        "msg",
        _s(
            _f(
                "pipelinerun",
                _s(
                    _f("uuid", StringType()),
                    _f("changeScope", _s(_f("services", ArrayType(StringType())))),
                ),
            )
        ),
    ),
)

ISSUES = _s(
    _f("issue_id", LongType()),
    _f("project_id", LongType()),
    _f("issue_key", StringType()),
    _f("status", StringType()),
    _f("created", DateType()),
    _f("labels", ArrayType(StringType())),
    _f("summary", StringType()),
)

ISSUE_FIELDS = _s(_f("issue_id", LongType()), _f("field_name", StringType()), _f("field_value", StringType()))

ISSUE_LINKS = _s(
    _f("source_issue_id", LongType()),
    _f("destination_issue_id", LongType()),
    _f("link_name", StringType()),
)

PROJECTS = _s(_f("project_id", LongType()), _f("project_name", StringType()))

FAILURE_REPORT = _s(
    _f("datestr", StringType()),
    _f("suite", StringType()),
    _f("test_uri", StringType()),
    _f("city_id", LongType()),
    _f("city_name", StringType()),
    _f("action_failure", StringType()),
    _f("error_message", StringType()),
    _f("error_assertions", StringType()),
    _f("run_status", StringType()),
    _f("stdout_uri", StringType()),
    _f("stderr_uri", StringType()),
)

REGISTRY = _s(
    _f("suite", StringType()),
    _f("uri", StringType()),
    _f("uuid", StringType()),
    _f("last_updated", TimestampNTZType()),
)

TABLE_SCHEMAS = {
    "test_runs": TEST_RUNS,
    "probe_results": PROBE_RESULTS,
    "test_cases": TEST_CASES,
    "pipeline_runs": PIPELINE_RUNS,
    "issues": ISSUES,
    "issue_fields": ISSUE_FIELDS,
    "issue_links": ISSUE_LINKS,
    "projects": PROJECTS,
    "failure_report": FAILURE_REPORT,
    "registry": REGISTRY,
}
