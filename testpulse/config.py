"""Constants of the reliability model and the parameters of a report run."""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass, field
from datetime import date, datetime


@dataclass(frozen=True)
class Config:
    """Names and thresholds that the reports share.

    The defaults describe the tracker and CI conventions the reports were written for; a
    deployment with other field names or runner names passes its own ``Config``.
    """

    # CI runner whose runs count towards reliability.
    runner: str = "gate"
    # Final run statuses: one passing, two failing. Other statuses leave the denominator.
    passed_status: str = "passed"
    failed_statuses: tuple[str, ...] = ("execution_failed", "soft_fail")
    # Stability marker of a run flagged as flaky.
    unsound_marker: str = "TEST_STABILITY_TYPE_UNSOUND"
    # Probe result text that counts as a pass; anything else fails.
    probe_pass_value: str = "true"
    # Tracker conventions: custom fields and the epic-to-story link type.
    uri_field: str = "Test URI"
    epic_field: str = "Epic Name"
    link_name: str = "epic-story"
    # Active stories: this status, and none of these label substrings (case-sensitive).
    active_status: str = "Closed"
    excluded_label_substrings: tuple[str, ...] = ("offboarded", "Blocked")
    # Pipelines whose first changed service is this one only touch tests.
    excluded_service: str = "ci-test-only"
    # Catalogue horizons in days: current versions by day, newest versions by update time.
    catalog_horizon_days: int = 360
    active_catalog_horizon_days: int = 600
    # Earliest day of run history consulted when looking for a test's latest run.
    run_history_floor: date = date(2023, 1, 1)
    # Only URIs starting with this prefix take part in the latest-run report.
    test_uri_prefix: str = "test"
    # Reliability bucket edges: above the first, from the second, from the third.
    bucket_edges: tuple[float, float, float] = (95.0, 90.0, 80.0)
    # A suite is an epic named with this prefix; a short name (any case) is an alias of it.
    suite_prefix: str = "suite-"
    # Base URLs of the analytics page and the probe console.
    analytics_link_base: str = "https://dash.example.test/analytics?testUri="
    probe_link_base: str = "https://probes.example.test/v2/?test="

    @property
    def final_statuses(self) -> tuple[str, ...]:
        return (self.passed_status, *self.failed_statuses)

    def resolve_suite(self, name: str) -> str:
        """The epic name of a suite given by its epic name or by its short alias.

        A name that already starts with the prefix, in any case, is an epic name and stays as
        it is (``Suite-Ledger`` is its own epic); ``checkout`` or ``Checkout`` becomes
        ``suite-checkout``. Nothing else is substituted: an unknown suite simply has no tests.
        """
        if not name:
            raise ValueError("a suite name is required")
        if not self.suite_prefix or name.lower().startswith(self.suite_prefix.lower()):
            return name
        return self.suite_prefix + name.lower()


DEFAULT_CONFIG = Config()

_CONF_PREFIX = "spark.testpulse."


@dataclass(frozen=True)
class ReportParams:
    """Parameters of one scheduled run of the reports.

    The defaults are the standard reporting window: the last eleven days of June 2025 for
    range reports, a seven-day lookback for trailing reports, and the whole May-June period
    for trends. A scheduled job overrides any of them with Spark settings named
    ``spark.testpulse.<field>``, for example ``--conf spark.testpulse.suite=suite-ledger``.
    """

    suite: str = "suite-checkout"
    # Short suite name used by the flat failure report.
    lob: str = "checkout"
    start: date = date(2025, 6, 20)
    end: date = date(2025, 6, 30)
    as_of: date = date(2025, 6, 30)
    days: int = 7
    history_start: date = date(2025, 5, 1)
    history_end: date = date(2025, 6, 30)
    # First day whose pipelines are forecast; earlier runs are learned from.
    forecast_from: date = date(2025, 6, 17)
    backfill_first: date = date(2025, 6, 1)
    backfill_last: date = date(2025, 6, 30)
    now: datetime = datetime(2025, 7, 1, 0, 0, 0)
    config: Config = field(default=DEFAULT_CONFIG)

    @classmethod
    def from_spark_conf(cls, spark) -> "ReportParams":
        """Defaults overridden by ``spark.testpulse.*`` settings of the session."""
        values = {}
        for f in dataclasses.fields(cls):
            if f.name == "config":
                continue
            raw = spark.conf.get(_CONF_PREFIX + f.name, None)
            if raw is None:
                continue
            default = f.default
            if isinstance(default, datetime):
                values[f.name] = datetime.fromisoformat(raw)
            elif isinstance(default, date):
                values[f.name] = date.fromisoformat(raw)
            elif isinstance(default, int):
                values[f.name] = int(raw)
            else:
                values[f.name] = raw
        return cls(**values)
