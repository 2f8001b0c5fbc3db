"""Start a daily job by task name and ISO run date.

``python -m visitlens --task standardise --execution-date 2023-04-12 --landing ... --standardised-table ...
--curated-table ...``, or the same arguments after ``spark-submit visitlens/__main__.py``.

Uses the session the submission provides; tables are read and written through
its catalog.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from visitlens.plans.jobs import JobConfig, JobFailed, run_task


def parse_args(argv=None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="visitlens", allow_abbrev=False)
    parser.add_argument("--task", required=True, help="standardise or curate")
    parser.add_argument("--execution-date", required=True, help="run date as YYYY-MM-DD")
    parser.add_argument("--landing", required=True, help="landing root holding yyyy/MM/dd folders")
    parser.add_argument("--standardised-table", required=True)
    parser.add_argument("--curated-table", required=True)
    parser.add_argument("--standardised-location")
    parser.add_argument("--curated-location")
    parser.add_argument("--format", default="parquet")
    return parser.parse_args(argv)


def main(argv=None) -> int:
    args = parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"visitlens {args.task} {args.execution_date}").getOrCreate()
    config = JobConfig(
        landing=args.landing,
        standardised_table=args.standardised_table,
        curated_table=args.curated_table,
        standardised_location=args.standardised_location,
        curated_location=args.curated_location,
        fmt=args.format,
    )
    try:
        result = run_task(spark, args.task, args.execution_date, config)
    except JobFailed as failure:
        logging.getLogger("visitlens").error("%s", failure)
        return 1
    logging.getLogger("visitlens").info("%s %s: %d rows written, checks %s", result.task, result.run_date,
                                        result.rows_written, result.gate)
    return 0


if __name__ == "__main__":
    sys.exit(main())
