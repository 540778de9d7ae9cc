"""Run any job from the command line: ``python -m fundlake JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame

import fundlake
from fundlake import plans, streaming
from fundlake.session import build_session

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return all jobs by name: the public functions in ``plans`` and ``streaming`` with a ``spark`` parameter."""
    modules = [
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if "spark" in inspect.signature(function).parameters
    }


def _add_cli_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if parameter.name == "years":
        parser.add_argument(
            flag,
            nargs="+",
            metavar="YEAR",
            help="one year, or the first and last of a range",
        )
    elif parameter.name == "current_month":
        parser.add_argument(
            flag, default=f"{date.today():%Y%m}", help="default: this month"
        )
    elif parameter.name == "site":
        parser.add_argument(flag, type=int)
    elif isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
    elif default is None:
        parser.add_argument(flag)
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its keyword-only parameters as options."""
    parser = argparse.ArgumentParser(prog="fundlake", description=fundlake.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        command.add_argument(
            "source", help="the folder of the input tables, or of the files to import"
        )
        command.add_argument(
            "--result",
            metavar="FOLDER",
            help="write the job's result to this new folder as Parquet",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name == "out_dir":
                command.add_argument(
                    "--out",
                    dest="out_dir",
                    help="the folder for the job's tables, files and reports",
                )
            elif parameter.kind is parameter.KEYWORD_ONLY:
                _add_cli_option(command, parameter)
        command.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and either write its result as Parquet or show the first rows."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    source = options.pop("source")
    result_dir = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(fundlake.__name__).setLevel(logging.INFO)
    try:
        result_df = job(build_session(), source, **options)
    except ValueError as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
    if result_dir is None:
        result_df.show()
    else:
        result_df.write.parquet(result_dir)
