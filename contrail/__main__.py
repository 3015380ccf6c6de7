"""Run one job from the command line and write its result.

    python -m contrail total_shared_flights hdfs:///data/flights/2017 hdfs:///reports/shared

or through ``spark-submit --py-files contrail.zip contrail/__main__.py <job> <folder> <output>``.  The
folder holds the tables as ``<name>.parquet``; the result is written to
``output`` (CSV with a header, or Parquet), replacing earlier output.  The
reports can also start from delivered CSV files:

    python -m contrail reports_from_files 'in/flights*.csv' all-rows --set passenger_files=in/passengers.csv --set output_root=reports
"""

from __future__ import annotations

import argparse
import inspect

from contrail import jobs
from contrail.session import build_session
from contrail.sources import csv_io


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="contrail", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names(), metavar="job", help="a function of contrail.jobs, e.g. travel_groups")
    parser.add_argument("folder", help="folder holding the tables as <name>.parquet; for reports_from_files, the flight CSV files")
    parser.add_argument("output", help="where the result is written")
    parser.add_argument("--format", choices=("csv", "parquet"), default="csv")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", dest="arguments",
        help="an argument of the job, e.g. --set from_date=2017-01-01 --set min_flights=5",
    )
    args = parser.parse_args(argv)
    arguments = dict(a.split("=", 1) for a in args.arguments)
    unknown = arguments.keys() - inspect.signature(getattr(jobs, args.job)).parameters.keys()
    if unknown:
        parser.error(f"{args.job} has no argument {', '.join(sorted(unknown))}")

    spark = build_session(master=args.master, app_name=f"contrail-{args.job}")
    result = getattr(jobs, args.job)(
        spark, args.folder, **{name: int(v) if v.lstrip("-").isdigit() else v for name, v in arguments.items()}
    )
    if args.format == "csv":
        csv_io.write_report(result, args.output)
    else:
        result.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
