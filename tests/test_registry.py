"""Registry sync, backfill and audits against a private registry folder."""

from __future__ import annotations

import json
import os
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from testpulse.plans import catalog, registry_sync
from testpulse.sources import registry_store as store
from testpulse.sources.tables import TableSource
from tests.builders import case, cases_df, issue, registry_df, tracker_dfs
from tests.conftest import data_dir

SUITE = "suite-a"
NOW = datetime(2025, 7, 1)
AS_OF = date(2025, 6, 30)


def small_tracker(spark):
    """Epic 1 with stories 10..13; made-up URIs."""
    issues = [issue(1), issue(10), issue(11), issue(12), issue(13)]
    fields = [(1, "Epic Name", SUITE), (10, "Test URI", "test://s/known"), (11, "Test URI", "test://s/new"),
              (12, "Test URI", "test://s/Other"), (13, "Test URI", None)]
    links = [(1, i, "epic-story") for i in (10, 11, 12, 13)]
    return tracker_dfs(spark, issues, fields, links, [(1, "proj")])


def small_cases(spark):
    return cases_df(spark, [
        case("2025-06-01", "k2", "test://s/known"),
        case("2025-06-01", "n1", "test://s/new"),
        case("2025-06-01", "n2", "test://s/new"),
        case("2025-06-01", "o1", "test://s/other"),
    ])


def exported_tests(folder):
    found = []
    for place, _, names in os.walk(folder):
        for name in names:
            if name.endswith(".json") and "_staged" not in place:
                with open(os.path.join(place, name)) as lines:
                    found += [json.loads(line) for line in lines]
    return sorted((e["uri"], e["uuid"]) for e in found)


class Stopped(Exception):
    """Stands for a job that dies."""


def test_sync_summary_counts(spark):
    registry = registry_df(spark, [(SUITE, "test://s/known", "k1", datetime(2025, 1, 1)),
                                   (SUITE, "test://s/known", "k1", datetime(2025, 1, 1))])
    row = registry_sync.sync_summary(small_tracker(spark), small_cases(spark), registry, SUITE, AS_OF).collect()[0]
    assert (row.existing_uris, row.discovered, row.added) == (1, 4, 3)


def test_registry_audits(spark):
    registry = registry_df(spark, [
        (SUITE, "test://s/a", "a1", datetime(2025, 1, 1)),
        (SUITE, "test://s/a", "a2", None),
        (SUITE, "test://s/a", "a2", None),
        (SUITE, "test://s/B", "b1", datetime(2025, 1, 1)),
        (SUITE, "test://s/c", "c1", datetime(2025, 1, 1)),
    ])
    dup = [tuple(r) for r in registry_sync.registry_duplicates(registry).collect()]
    assert dup == [(SUITE, "test://s/a", 2, ["a1", "a2"], 3)]
    cases = cases_df(spark, [case("2025-06-01", "a2", "test://s/a"), case("2025-06-01", "b1", "test://s/b")])
    stale = sorted(tuple(r) for r in registry_sync.stale_registry_entries(registry, cases, AS_OF).collect())
    assert stale == [(SUITE, "test://s/a", "a1", True), (SUITE, "test://s/c", "c1", False)]
    uri_map = sorted(tuple(r) for r in registry_sync.registry_uri_map_report(registry).collect())
    assert uri_map == [(SUITE, "a1", "test://s/a"), (SUITE, "a2", "test://s/a"), (SUITE, "b1", "test://s/B"),
                       (SUITE, "c1", "test://s/c")]
