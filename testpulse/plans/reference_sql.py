"""Reference SQL of the reports, for checking them against an independent engine.

Each ``sql/<name>.sql`` states in plain DuckDB SQL what the report ``<name>`` returns for
the tables registered as views under their own names. The text is a template: report
parameters appear as ``{suite}``, ``{start}`` and so on, and ``@@other@@`` includes the
reference query ``other`` as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

from testpulse.config import ReportParams

SQL_DIR = Path(__file__).parent / "sql"
_INCLUDE = re.compile(r"@@([a-z_]+)@@")


def sql_parameters(params: ReportParams) -> dict[str, str]:
    c = params.config
    return {
        "suite": params.suite,
        "lob": params.lob,
        "start": params.start.isoformat(),
        "end": params.end.isoformat(),
        "as_of": params.as_of.isoformat(),
        "days": str(int(params.days)),
        "history_start": params.history_start.isoformat(),
        "history_end": params.history_end.isoformat(),
        "runner": c.runner,
        "unsound": c.unsound_marker,
        "floor": c.run_history_floor.isoformat(),
        "horizon": str(c.catalog_horizon_days),
        "active_horizon": str(c.active_catalog_horizon_days),
        "excluded_service": c.excluded_service,
        "uri_field": c.uri_field,
        "epic_field": c.epic_field,
        "link_name": c.link_name,
        "analytics_base": c.analytics_link_base,
        "probe_base": c.probe_link_base,
    }


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str, params: ReportParams | None = None) -> str:
    """The reference SQL of report ``name`` with parameters filled in."""
    params = params or ReportParams()
    text = (SQL_DIR / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    body = body.format(**sql_parameters(params)).strip().rstrip(";")
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1), params), body)
