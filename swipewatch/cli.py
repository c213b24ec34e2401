"""Command-line interface: exposes each job in :mod:`swipewatch.plans` as a subcommand, with parameters as options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from swipewatch import plans
from swipewatch.model.boosting import TreeSettings
from swipewatch.model.tuning import FULL_GRID, TRIAL_GRID, settings_grid
from swipewatch.session import build_session


def tree_settings(text: str) -> TreeSettings:
    """Parse tree settings from a JSON object such as ``{"trees": 100, "depth": 8}``."""
    return TreeSettings(**json.loads(text))


def tree_grid(text: str) -> Sequence[TreeSettings]:
    """Parse a hyperparameter grid: ``full``, ``trial``, or a JSON object of lists such as ``{"depth": [4, 6]}``."""
    return {"full": FULL_GRID, "trial": TRIAL_GRID}.get(text) or settings_grid(
        **json.loads(text)
    )


# Maps parameter annotations to argparse settings. Parameters of other types can only be set from Python.
_OPTION_TYPES = {
    "int": {"type": int},
    "int | None": {"type": int},
    "float": {"type": float},
    "str": {},
    "str | None": {},
    "date": {"type": date.fromisoformat},
    "Sequence[str]": {"nargs": "+"},
    "Sequence[int]": {"nargs": "+", "type": int},
    "TreeSettings": {"type": tree_settings, "metavar": "JSON"},
    "Sequence[TreeSettings]": {"type": tree_grid, "metavar": "full|trial|JSON"},
}


def discover_jobs() -> dict[str, Callable]:
    """Return all job functions, keyed by name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__)
        if module.name != "inputs"
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{name}") for name in module_names
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="swipewatch", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted((jobs or discover_jobs()).items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--result-dir",
            help="write the returned table to this new folder instead of showing it",
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif parameter.annotation in _OPTION_TYPES:
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    flag,
                    default=argparse.SUPPRESS,
                    **_OPTION_TYPES[parameter.annotation],
                )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the selected job and show or write its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("swipewatch").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if isinstance(result, DataFrame) and result_dir:
        result.write.parquet(result_dir)
    elif isinstance(result, DataFrame):
        result.show(truncate=40)
