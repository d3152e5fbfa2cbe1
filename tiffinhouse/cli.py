"""Run a warehouse job from the command line. Options are derived from the job's function signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from tiffinhouse.catalog import COMMANDS, JOBS
from tiffinhouse.runtime.session import build_session

_ARG_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}
_SUBCOMMANDS = JOBS | COMMANDS
_MAX_DISPLAY_ROWS = 50


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tiffinhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in _SUBCOMMANDS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = _SUBCOMMANDS[options.pop("job")]
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tiffinhouse").setLevel(logging.INFO)

    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    subparser.add_argument(
        "--output", help="a new folder for the result; without it, show the top"
    )
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        param_type, *_ = get_args(parameter.annotation) or (parameter.annotation,)
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, type=_ARG_PARSERS[param_type])
        elif param_type is bool:
            subparser.add_argument(flag, action="store_true")
        elif param_type in _ARG_PARSERS:
            help_text = None if parameter.default is None else "default: %(default)s"
            subparser.add_argument(
                flag,
                type=_ARG_PARSERS[param_type],
                default=parameter.default,
                help=help_text,
            )
