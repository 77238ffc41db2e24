"""CLI: `python -m ebbline JOB DATA_DIR [options]`. Options are derived from each job's keyword-only parameters."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date

from ebbline.catalog import Job, discover_jobs
from ebbline.plans.workflows import StepFailed
from ebbline.session import build_session
from ebbline.sources.folders import Folder
from ebbline.sources.saved import SavedTable
from ebbline.sources.tables import InputError

log = logging.getLogger(__name__)


def _get_job_defaults(job: Job) -> dict[str, object]:
    """Return the defaults of a job's keyword-only parameters, excluding those that default to a function."""
    parameters = inspect.signature(job).parameters.values()
    return {
        p.name: p.default
        for p in parameters
        if p.kind is p.KEYWORD_ONLY and not inspect.isfunction(p.default)
    }


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    if default is inspect.Parameter.empty:
        parser.add_argument(flag, required=True)
    elif dataclasses.is_dataclass(default):
        for field, value in dataclasses.asdict(default).items():
            _add_option(parser, field, value)
    elif default is None:
        parser.add_argument(flag)
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag,
            type=type(default[0]),
            nargs="+",
            default=default,
            help="default: %(default)s",
        )
    else:
        arg_type = date.fromisoformat if isinstance(default, date) else type(default)
        parser.add_argument(
            flag, type=arg_type, default=default, help="default: %(default)s"
        )


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ebbline", description="Run a job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--out", help="the folder to save tables in; without it nothing is kept"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="result rows to print; default: %(default)s",
        )
        for param_name, default in _get_job_defaults(job).items():
            _add_option(subparser, param_name, default)
    return parser


def _run_job(job: Job, options: dict) -> None:
    job_kwargs = {
        name: (
            type(default)(
                **{field: options[field] for field in dataclasses.asdict(default)}
            )
            if dataclasses.is_dataclass(default)
            else options[name]
        )
        for name, default in _get_job_defaults(job).items()
    }
    spark = build_session()
    if "out_dir" in inspect.signature(job).parameters:
        result_df = job(spark, options["data_dir"], options["out"], **job_kwargs)
    else:
        result_df = job(spark, options["data_dir"], **job_kwargs)
        if options["out"]:
            table = SavedTable(Folder(spark, options["out"]) / job.__name__)
            table.replace(result_df)
            result_df = table.read()
    if options["show"]:
        result_df.show(options["show"], truncate=60)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run the selected job from `jobs` (the market jobs by default) and return the exit code."""
    options = _build_parser(jobs or discover_jobs()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ebbline").setLevel(logging.INFO)
    try:
        _run_job(options.job, vars(options))
    except (InputError, StepFailed, ValueError) as error:
        log.error("%s failed: %s", options.job.__name__, error)
        return 1
    return 0
