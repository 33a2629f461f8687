"""Command-line interface: ``python -m duebook <job> <data_dir> [options]``."""

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

from duebook.catalog import Job, jobs
from duebook.errors import InputError
from duebook.policy import STANDARD_POLICY, Policy
from duebook.session import build_session


def read_policy(path: str, base: Policy = STANDARD_POLICY) -> Policy:
    """Return the ``base`` policy with overrides from a JSON file applied."""
    overrides = json.loads(Path(path).read_text("utf-8"))
    tuple_overrides = {
        name: tuple(value)
        for name, value in overrides.items()
        if isinstance(value, list)
    }
    return replace(base, **(overrides | tuple_overrides))


def build_parser(catalog: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job-specific parameter."""
    parser = argparse.ArgumentParser(
        prog="duebook", description="Run one job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in (catalog or jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result there as Parquet"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, catalog: Mapping[str, Job] | None = None
) -> None:
    """Run one job, then save its result or show the first rows."""
    catalog = catalog or jobs()
    options = vars(build_parser(catalog).parse_args(argv))
    job = catalog[options.pop("job")]
    master = options.pop("master")
    save_path = options.pop("save")
    try:
        result_df = job(build_session(master), **options)
    except InputError as error:
        raise SystemExit(f"duebook: {error}") from error
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=40)


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    default_policy = (
        parameters["policy"].default if "policy" in parameters else STANDARD_POLICY
    )
    kwargs_by_type = {
        bool: {"action": "store_true"},
        int: {"type": int},
        date: {"type": date.fromisoformat},
        Sequence[date]: {"type": date.fromisoformat, "nargs": "+"},
        Policy: {
            "type": partial(read_policy, base=default_policy),
            "metavar": "JSON_FILE",
        },
    }
    for parameter in list(parameters.values())[2:]:
        # Scheduled runs must not default to a hard-coded date or write to a working directory.
        is_required = parameter.name in ("run_date", "output_dir")
        subparser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            required=is_required,
            default=parameter.default,
            help="default: %(default)s" if parameter.annotation is int else None,
            **kwargs_by_type.get(parameter.annotation, {}),
        )
