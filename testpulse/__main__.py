"""Run one report over a folder of tables and write it as Parquet.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/ckpt -m testpulse \\
        run_reliability hdfs:///ci/tables hdfs:///reports/run_reliability --set suite=suite-ledger

``--set name=value`` overrides a report parameter (see ``testpulse.config.ReportParams``).
"""

from __future__ import annotations

import argparse

from testpulse.plans import jobs
from testpulse.session import build_session


def available_reports() -> list[str]:
    return sorted(name[: -len("_job")] for name in dir(jobs) if name.endswith("_job"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="testpulse", description=__doc__.splitlines()[0])
    parser.add_argument("report", choices=available_reports(), metavar="REPORT",
                        help="the report to run, e.g. run_reliability (a wrong name lists them all)")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet for every input table")
    parser.add_argument("output", help="where to write the report as Parquet")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="report parameter, e.g. suite=suite-ledger or start=2025-06-01")
    args = parser.parse_args(argv)
    settings = {}
    for item in args.set:
        name, _, value = item.partition("=")
        settings[f"spark.testpulse.{name}"] = value
    spark = build_session(f"testpulse-{args.report}", settings)
    getattr(jobs, f"{args.report}_job")(spark, args.tables_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
