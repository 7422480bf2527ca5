"""Command-line interface: `python -m ienami list` and `python -m ienami run JOB DATA_DIR`."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from ienami import plans, workflows
from ienami.session import build_session


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in `plans` and `workflows` whose first parameters are `spark` and `data_dir`."""
    jobs = {}
    for package in (workflows, plans):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                is_public = function.__module__ == module.name and not name.startswith(
                    "_"
                )
                if is_public and list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return jobs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ienami", description="Lakehouse jobs for a home brokerage."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")
    run_parser = subparsers.add_parser(
        "run", help="run one job and show the start of its result"
    )
    run_parser.add_argument("job")
    run_parser.add_argument(
        "data_dir", help="the folder of the raw tables, or a warehouse for reports"
    )
    run_parser.add_argument(
        "--output-dir",
        help="the warehouse to write to; without it, tables go to scratch space",
    )
    run_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="the day that counts as today"
    )
    run_parser.add_argument(
        "--force-refresh", action="store_true", default=None, help="stage files anew"
    )
    run_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result as Parquet into a new folder",
    )
    run_parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    parser, jobs = _build_parser(), discover_jobs()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:32}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in jobs.items()
            )
        )
        return

    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see `ienami list`")
    job = jobs[args.job]
    options = {
        name: value
        for name in ("output_dir", "as_of", "force_refresh")
        if (value := getattr(args, name))
    }
    try:
        inspect.signature(job).bind(None, args.data_dir, **options)
    except TypeError as exc:
        parser.error(f"{args.job}: {exc}")

    result_df = job(build_session(args.master), args.data_dir, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)
