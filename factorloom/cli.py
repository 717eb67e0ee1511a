"""Command-line interface for running jobs on a directory of input tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from functools import partial

from factorloom.jobs import all_jobs
from factorloom.operators.rows import filter_by_key
from factorloom.plans.backtests import backtest_csv
from factorloom.session import start_session
from factorloom.settings import Study, Terms
from factorloom.sources.catalog import EXTRACTS, INDEX_WEIGHTS
from factorloom.sources.importing import import_downloads
from factorloom.sources.store import Store
from factorloom.streaming.arrivals import Pace

# Job parameters with these names are expanded into one CLI option per dataclass field.
_CONFIG_CLASSES = {"study": Study, "terms": Terms, "pace": Pace}
_PARSERS = {
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    int | None: int,
    str | None: str,
}
_VENDOR_TABLES = (INDEX_WEIGHTS, *EXTRACTS)

# Job parameters exposed as positional arguments, with their help text.
_INPUT_HELP = {
    "data_dir": "the folder of the input tables",
    "weights_csv": "the file, or folder of files, with the rebalance table",
    "prices_csv": "the saved price table",
}


def _add_option(
    parser: argparse.ArgumentParser, name: str, value_type: type, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    parser.add_argument(
        flag,
        type=_PARSERS.get(value_type, value_type),
        default=default,
        help="default: %(default)s",
    )


def _add_command(subparsers: argparse.Action, job: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(job)
    command = subparsers.add_parser(
        job.__name__, help=description.splitlines()[0], description=description
    )
    for name in inspect.signature(job).parameters:
        if name in _INPUT_HELP:
            command.add_argument(name, help=_INPUT_HELP[name])
    command.add_argument(
        "--master", help="the Spark master, if not run through spark-submit"
    )
    return command


def build_parser() -> argparse.ArgumentParser:
    """Build the parser with a subcommand per job, plus subcommands to import CSV downloads and backtest CSV files."""
    parser = argparse.ArgumentParser(
        prog="factorloom", description="Equity factor research on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")

    command = _add_command(subparsers, import_downloads)
    command.set_defaults(run=_import)
    for table in _VENDOR_TABLES:
        _add_option(command, table.name, str, None)
    command.add_argument(
        "--fetched-at",
        type=datetime.fromisoformat,
        help="when the files were downloaded",
    )

    for job in (*all_jobs().values(), backtest_csv):
        command = _add_command(subparsers, job)
        command.set_defaults(run=partial(_run_job, job))
        command.add_argument(
            "--out-dir", help="where to save the result and the job's tables"
        )
        command.add_argument(
            "--symbol",
            help="the symbol to look up, or whose rows of the result to show",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in _CONFIG_CLASSES:
                for field in fields(_CONFIG_CLASSES[parameter.name]):
                    _add_option(command, field.name, field.type, field.default)
            elif (
                parameter.annotation in (date, date | None, float)
                or parameter.name == "portfolio_id"
            ):
                _add_option(
                    command, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def _import(options: dict) -> None:
    paths = {
        table: options[table.name] for table in _VENDOR_TABLES if options[table.name]
    }
    import_downloads(
        start_session(options["master"]),
        paths,
        options["data_dir"],
        options["fetched_at"],
    )


def _run_job(job: Callable, options: dict) -> None:
    """Run one job, save its result under ``--out-dir`` if given, and show its first rows."""
    job_kwargs = {}
    for name in inspect.signature(job).parameters:
        if name in _CONFIG_CLASSES:
            job_kwargs[name] = _CONFIG_CLASSES[name](
                **{f.name: options[f.name] for f in fields(_CONFIG_CLASSES[name])}
            )
        elif name in options:
            job_kwargs[name] = options[name]

    spark = start_session(options["master"])
    result = job(spark, **job_kwargs)
    if options["out_dir"]:
        result = Store(spark, options["out_dir"]).save(
            result, f"results/{options['job']}"
        )
    filter_by_key(result, options["symbol"]).show()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("factorloom").setLevel(logging.INFO)
    options["run"](options)
