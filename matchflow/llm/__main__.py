"""CLI entry point for corpus jobs: ``python -m matchflow.llm <job> --data <folder> --output <folder>``."""

import argparse
import inspect
from collections.abc import Sequence

from matchflow.llm import queries
from matchflow.session import build_session, tune_shuffle_partitions
from matchflow.storage.folders import Folder

JOBS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m matchflow.llm", description="Report on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job", dest="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the report, as Parquet"
        )
    args = parser.parse_args(argv)
    spark = build_session(f"matchflow {args.job}")
    tune_shuffle_partitions(spark, Folder(spark, args.data).size())
    JOBS[args.job](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
