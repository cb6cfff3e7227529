"""Run one corpus job on a source folder."""

import argparse
import inspect
from collections.abc import Sequence

from starmart.llm.jobs import JOBS
from starmart.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="starmart.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:26} {inspect.getdoc(job)}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "--source",
        required=True,
        help="folder with one <table>.parquet per source table",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result as Parquet"
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default the one given to spark-submit"
    )
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(args.master), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
