"""Command line: run one job over a table folder.

    spark-submit --py-files arcflow.zip arcflow/__main__.py total_flow hdfs:///traffic/week-10
    python -m arcflow top_total_flow /data/week-10 --show 20

The session comes from the submitting environment; the package's recommended
settings are applied only where the session leaves them unset. The job's
result is printed (``--show`` rows); jobs that write files also leave them in
their run folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from arcflow.plans import ingest, jobs, report
from arcflow.session import recommended_conf


def available_jobs() -> dict:
    """Job name -> function of (spark, tables_dir), from the plan modules."""
    found = {}
    for module in (jobs, ingest, report):
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="arcflow", description="Run one traffic analysis job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"arcflow-{args.job}").getOrCreate()
    for key, value in recommended_conf().items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    known[args.job](spark, args.tables_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
