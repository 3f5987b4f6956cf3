"""Job parameters from Spark settings, the command-line entry point and empty stream sources."""

from __future__ import annotations

import os
from datetime import date, datetime

from testpulse.config import ReportParams
from testpulse.plans import jobs
from tests.conftest import data_dir


def test_parameters_come_from_spark_settings(spark):
    keys = {"spark.testpulse.suite": "ledger", "spark.testpulse.start": "2025-06-01",
            "spark.testpulse.days": "3", "spark.testpulse.now": "2025-07-02T06:00:00"}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        p = ReportParams.from_spark_conf(spark)
        assert (p.suite, p.start, p.days, p.now) == ("ledger", date(2025, 6, 1), 3, datetime(2025, 7, 2, 6))
        assert p.end == ReportParams().end
        report = jobs.run_reliability_job(spark, data_dir("sf0.01"))
        assert report.count() > 0
        registry_uuids = {r.uuid for r in spark.read.parquet(os.path.join(data_dir("sf0.01"), "registry.parquet"))
                          .where("suite = 'suite-ledger'").select("uuid").collect()}
        assert {r.testcase_uuid for r in report.collect()} <= registry_uuids
    finally:
        for k in keys:
            spark.conf.unset(k)
