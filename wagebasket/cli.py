"""Run a job on a folder of source tables."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from wagebasket.jobs import find_jobs
from wagebasket.session import create_cluster_session, create_local_session
from wagebasket.sources.schemas import SourceError
from wagebasket.sources.stored import StoredTable
from wagebasket.streaming.runner import Pace
from wagebasket.study import Scope


def main(
    argv: Sequence[str] | None = None, jobs: dict[str, Callable] | None = None
) -> None:
    args = _parser(jobs or find_jobs()).parse_args(argv)
    spark = create_local_session(args.local) if args.local else create_cluster_session()

    if args.job is None:
        for folder in StoredTable(spark, args.table_dir).superseded():
            print(folder)
        return

    parameters = inspect.signature(args.job).parameters
    job_kwargs = {
        name: value
        for name, value in vars(args).items()
        if name in parameters and value
    }
    if "pace" in parameters:
        job_kwargs["pace"] = Pace(args.files_per_batch, args.every)
    if "scope" in parameters:
        job_kwargs["scope"] = Scope(args.country, args.continent, tuple(args.foods))
    try:
        result_df = args.job(spark, **job_kwargs)
    except (SourceError, FileNotFoundError) as error:
        raise SystemExit(str(error)) from error

    if args.export:
        result_df.write.format(args.format).option("header", True).save(args.export)
    else:
        result_df.show(args.show, truncate=40)


def _parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "source_dir", help="a source folder, catalog:DATABASE or marts:FOLDER"
    )
    common_parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    common_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    common_parser.add_argument(
        "--export", metavar="FOLDER", help="write the whole result to a new folder"
    )
    common_parser.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )

    parser = argparse.ArgumentParser(prog="wagebasket", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    superseded_parser = subparsers.add_parser(
        "superseded", help="List a stored table's unused subfolders."
    )
    superseded_parser.set_defaults(job=None)
    superseded_parser.add_argument("table_dir", help="the folder of a stored table")
    superseded_parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.replace("%", "%%"),
            description=description,
        )
        job_parser.set_defaults(job=job)
        parameters = inspect.signature(job).parameters
        if "output_dir" in parameters:
            job_parser.add_argument(
                "output_dir", help="the folder for the tables that the job stores"
            )
        if "table" in parameters:
            job_parser.add_argument("table", help="the name to publish under")
        if "macro_table" in parameters:
            job_parser.add_argument(
                "macro_table", help="the name to publish the macro mart under"
            )
        if "cutoff" in parameters:
            job_parser.add_argument(
                "--cutoff", type=date.fromisoformat, metavar="YYYY-MM-DD"
            )
        if "scope" in parameters:
            job_parser.add_argument(
                "--country", default=Scope.country_code, metavar="ISO3"
            )
            job_parser.add_argument("--continent", default=Scope.continent)
            job_parser.add_argument(
                "--foods", nargs="+", default=Scope.foods, metavar="NAME"
            )
        if "pace" in parameters:
            job_parser.add_argument(
                "--every", metavar="INTERVAL", help='keep running, e.g. "1 hour"'
            )
            job_parser.add_argument(
                "--files-per-batch", type=int, default=Pace.files_per_batch
            )
    return parser
