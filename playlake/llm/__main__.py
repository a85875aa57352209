"""Run one corpus job on a directory of tables: python -m playlake.llm JOB --tables PATH [--output PATH]."""

import argparse
from collections.abc import Sequence

from playlake.jobs import discover_jobs
from playlake.llm import queries
from playlake.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs(queries)
    parser = argparse.ArgumentParser("playlake.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument("--tables", required=True, metavar="PATH")
    parser.add_argument(
        "--output",
        metavar="PATH",
        help="write the result to this new Parquet folder and show nothing",
    )
    args = parser.parse_args(argv)

    result = jobs[args.job](start_session(), args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
