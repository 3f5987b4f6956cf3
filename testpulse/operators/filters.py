"""Row filters and projections over the logs and the tracker.

Day filters are written twice on purpose: a plain text comparison on ``datestr`` that
Parquet can push into the scan (row-group and partition pruning), and the exact test on
the parsed day, which also drops rows whose ``datestr`` is not a valid day. For valid
``YYYY-MM-DD`` text the two agree, so the pushed filter only ever removes rows early.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from testpulse.config import DEFAULT_CONFIG, Config
from testpulse.functions.columns import event_day, has_excluded_label


def check_range(start: date | None, end: date | None, max_days: int | None = None) -> None:
    """Reject a reversed range, and one longer than ``max_days`` days when a cap is given."""
    if start is not None and end is not None and start > end:
        raise ValueError(f"start {start} is later than end {end}")
    if max_days is not None and start is not None and end is not None and (end - start).days > max_days:
        raise ValueError(f"range {start}..{end} is longer than {max_days} days")


def check_days(days: int, max_days: int | None = None) -> None:
    """Reject a lookback below one day, and one above ``max_days`` when a cap is given."""
    if days is None or int(days) < 1:
        raise ValueError(f"days must be at least 1, got {days}")
    if max_days is not None and int(days) > max_days:
        raise ValueError(f"days {days} is more than the allowed {max_days}")


def day_between(start: date | None, end: date | None, datestr: str = "datestr") -> Column:
    """Condition: the row's day lies in ``[start, end]``; either bound may be open."""
    check_range(start, end)
    text = F.col(datestr)
    day = event_day(datestr)
    cond = day.isNotNull()
    if start is not None:
        cond = cond & (text >= F.lit(start.isoformat())) & (day >= F.lit(start))
    if end is not None:
        cond = cond & (text <= F.lit(end.isoformat())) & (day <= F.lit(end))
    return cond


def date_range(df: DataFrame, start: date | None, end: date | None, datestr: str = "datestr") -> DataFrame:
    """Keep rows whose day lies in ``[start, end]``, both inclusive."""
    return df.where(day_between(start, end, datestr))


def lookback_condition(days: int, as_of: date, inclusive: bool, datestr: str = "datestr") -> Column:
    """Condition for a trailing window of ``days`` ending at ``as_of``.

    ``inclusive`` keeps the day ``as_of - days`` itself (N + 1 days); otherwise the window
    starts the day after (N days). The window never reaches past ``as_of``.
    """
    check_days(days)
    first = as_of - timedelta(days=int(days)) + (timedelta(0) if inclusive else timedelta(days=1))
    return day_between(first, as_of, datestr)


def lookback(df: DataFrame, days: int, as_of: date, inclusive: bool, datestr: str = "datestr") -> DataFrame:
    return df.where(lookback_condition(days, as_of, inclusive, datestr))


def counted_runs(runs: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Runs of the counted runner that ended in a final status."""
    return runs.where(
        (F.col("msg.runner") == config.runner) & F.col("msg.status").isin(*config.final_statuses)
    )


def failed_runs(runs: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Runs of the counted runner that failed."""
    return runs.where(
        (F.col("msg.runner") == config.runner) & F.col("msg.status").isin(*config.failed_statuses)
    )


def unsound_runs(runs: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Runs flagged with the unsound stability marker."""
    return runs.where(F.col("msg.test_stability_type") == config.unsound_marker)


def issue_attribute(fields: DataFrame, name: str, alias: str) -> DataFrame:
    """One key/value field as a column: ``(issue_id, alias)``; repeated fields repeat."""
    return fields.where(F.col("field_name") == name).select("issue_id", F.col("field_value").alias(alias))


def active_issues(issues: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Issues in the active status whose labels carry no excluded substring.

    NULL labels exclude the issue (the joined text is NULL); an empty list keeps it.
    """
    return issues.where(
        (F.col("status") == config.active_status)
        & F.col("labels").isNotNull()
        & ~has_excluded_label("labels", config)
    )


def uri_prefix(df: DataFrame, prefix: str, col: str = "uri") -> DataFrame:
    """Keep rows whose URI starts with ``prefix`` (case-sensitive)."""
    return df.where(F.col(col).startswith(prefix))


def first_service(services) -> Column:
    """First changed service of a pipeline; NULL for a NULL or empty list."""
    s = F.col(services) if isinstance(services, str) else services
    return F.try_element_at(s, F.lit(1))


def exclude_test_only(pipelines: DataFrame, service: str) -> DataFrame:
    """Drop pipeline events whose first changed service is ``service``.

    A NULL or empty service list has no first service, so the event drops as well.
    """
    first = first_service("msg.pipelinerun.changeScope.services")
    return pipelines.where(first.isNotNull() & (first != service))


def for_suite(df: DataFrame, suite: str | None, col: str = "suite") -> DataFrame:
    """Rows of one suite (exact name); ``None`` keeps every suite."""
    return df if suite is None else df.where(F.col(col) == suite)


def require_keys(df: DataFrame, cols: list[str], non_empty: bool = False) -> DataFrame:
    """Drop rows with a NULL key (and an empty one when ``non_empty``)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
        if non_empty:
            cond = cond & (F.col(c) != "")
    return df.where(cond)
