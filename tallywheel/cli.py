"""Run jobs and manage stored models from the command line."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallywheel import plans, streaming
from tallywheel.functions.clock import HourSpan
from tallywheel.models.demand import RECIPES
from tallywheel.models.store import CANDIDATE, MODEL_NAME, ModelNotFound, ModelStore
from tallywheel.plans import datasets
from tallywheel.session import build_session
from tallywheel.sources.retention import find_unused_folders
from tallywheel.sources.workspace import TableNotFound, Workspace

# Maps job-specific parameters to their CLI flags.
JOB_OPTION_FLAGS = {
    "recipe": "--recipe",
    "span": "--years",
    "files_per_batch": "--files-per-batch",
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch and streaming jobs by name: public functions that take ``spark`` and ``input_dir`` first."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if module is not datasets
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except (argparse.ArgumentError, TableNotFound, ModelNotFound) as error:
        print(f"tallywheel: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallywheel", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("jobs", _list_jobs)
    run = add_command("run", _run)
    models = add_command("models", _list_models)
    promote = add_command("promote", _promote)
    run.add_argument(
        "job",
        choices=jobs(),
        metavar="job",
        help="one of those that 'tallywheel jobs' lists",
    )
    run.add_argument("--input", required=True, help="folder of raw tables")
    run.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default: %(default)s)",
    )
    run.add_argument(
        "--recipe", choices=RECIPES, help="the model that train_demand_model fits"
    )
    run.add_argument(
        "--years",
        type=_years,
        dest="span",
        metavar="FIRST-LAST",
        help="the span of a coverage audit",
    )
    run.add_argument(
        "--files-per-batch",
        type=int,
        help="the most files of a table that a stream takes at once",
    )
    promote.add_argument(
        "--version", default=CANDIDATE, help="number or alias (default: %(default)s)"
    )
    for subparser in (run, models, promote, add_command("unused", _list_unused)):
        subparser.add_argument(
            "--output", required=True, help="folder of stored tables and models"
        )
    for subparser in (models, promote):
        subparser.add_argument(
            "--name", default=MODEL_NAME, help="model name (default: %(default)s)"
        )
    return parser


def _years(text: str) -> HourSpan:
    first_year, _, last_year = text.partition("-")
    return HourSpan.of_years(int(first_year), int(last_year or first_year))


def _list_jobs(_options: argparse.Namespace) -> None:
    """List the available jobs."""
    for name, job in jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run a job. If it does not write its own tables, save the result to a table named after the job."""
    job = jobs()[options.job]
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: value
        for name in JOB_OPTION_FLAGS
        if (value := getattr(options, name)) is not None
    }
    if unsupported_flags := [
        JOB_OPTION_FLAGS[name] for name in job_kwargs if name not in parameters
    ]:
        raise argparse.ArgumentError(
            None, f"{options.job} doesn't take {', '.join(unsupported_flags)}"
        )

    spark = build_session()
    if "output_dir" in parameters:
        result_df = job(spark, options.input, options.output, **job_kwargs)
    else:
        result_df = Workspace(spark, options.output).write(
            options.job, job(spark, options.input, **job_kwargs)
        )
    result_df.show(options.show, truncate=False)


def _list_models(options: argparse.Namespace) -> None:
    """Print each stored version of a model with its aliases and training metadata, newest first."""
    store = ModelStore(build_session(), options.output, options.name)
    aliases = store.aliases()
    for version in store.versions.history():
        version_aliases = [
            alias for alias, number in aliases.items() if number == version.number
        ]
        print(
            json.dumps(
                {"version": version.number, "aliases": version_aliases, **version.facts}
            )
        )


def _promote(options: argparse.Namespace) -> None:
    """Promote a stored model version to production."""
    version_number = ModelStore(build_session(), options.output, options.name).promote(
        options.version
    )
    print(f"Version {version_number} of {options.name} is now in production.")


def _list_unused(options: argparse.Namespace) -> None:
    """List the folders of superseded and abandoned versions, which are safe to delete."""
    for folder in find_unused_folders(build_session(), options.output):
        print(folder)
