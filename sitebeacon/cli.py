"""Run one job. `<job> --help` shows what it does and the options it takes."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from sitebeacon.jobs import JOBS
from sitebeacon.session import build_session
from sitebeacon.sources.workspace import temporary_steps

# Maps the type annotation of a job's keyword-only parameter to its argparse settings.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[date]: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD", "nargs": "+"},
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the job specified in `argv`, and save its result or print the first rows."""
    logging.basicConfig(format="%(message)s")
    logging.getLogger("sitebeacon").setLevel(logging.INFO)
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    source = options.pop("source")
    save_to = options.pop("save_to")
    spark = build_session(f"sitebeacon {job_name}")
    with temporary_steps(spark):
        result = jobs[job_name](spark, source, **options)
        if save_to:
            result.write.parquet(save_to)
        else:
            result.show(truncate=40)


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's keyword-only parameters as options."""
    parser = argparse.ArgumentParser(prog="sitebeacon", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="<job>", required=True)
    for job_name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job_name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, job)
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    subparser.add_argument(
        "--source", required=True, help="the folder that holds the source tables"
    )
    subparser.add_argument(
        "--save-to",
        help="a new folder for the result as Parquet; without it, print the first rows",
    )
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help=_format_option_help(parameter),
                **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
            )


def _format_option_help(parameter: inspect.Parameter) -> str:
    if parameter.name == "output_dir":
        return "the warehouse that holds the job's tables; default: a new folder below spark.checkpoint.dir"
    if parameter.default is None:
        return "optional"
    values = (
        parameter.default
        if isinstance(parameter.default, tuple)
        else [parameter.default]
    )
    return f"default: {' '.join(map(str, values))}"
