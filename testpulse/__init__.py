"""Test-reliability analytics on Spark.

From CI run logs, black-box probe logs, a test-case change log, pipeline events, an issue
tracker and a registry of suite tests, the library works out which tests belong to a suite,
keeps the registry up to date and reports pass rates, reliability buckets, failing cities,
flaky tests and the steps that fail most often.

Every report is a plain function from DataFrames to a DataFrame built from native Spark
expressions; nothing is collected to the driver.
"""

from testpulse.config import Config, ReportParams

__all__ = ["Config", "ReportParams"]
