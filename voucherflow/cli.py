"""Command-line interface: ``python -m voucherflow NAME SOURCE``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from voucherflow.catalog import ENTRY_POINTS
from voucherflow.session import build_session
from voucherflow.settings import Settings
from voucherflow.sources.certificates import read_certificates
from voucherflow.sources.database import Database

_ARG_PARSERS = {
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int | None: int,
    str | None: str,
}
_ARG_HELP = {
    "source": "a folder of source tables, or a warehouse",
    "output": "the folder to write to",
    "root": "the folder to work on",
    "landing": "the folder in which request files land",
    "certificates": "a folder with one RUC.pem per issuer",
    "database": "a JDBC URL",
    "job": "the name of the job to run",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    entry_point = ENTRY_POINTS[options.pop("name")]
    result_dir = options.pop("result", None)
    if _has_parameter(entry_point, "settings"):
        setting_names = options.keys() & {field.name for field in fields(Settings)}
        overrides = {name: options.pop(name) for name in setting_names}
        options["settings"] = Settings(**{"run_at": datetime.now(UTC), **overrides})

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("voucherflow").setLevel(logging.INFO)
    spark = build_session()
    if "certificates" in options:
        options["certificates"] = read_certificates(spark, options["certificates"])
    if "database" in options:
        options |= {
            "database": Database(options["database"]),
            "job": ENTRY_POINTS[options["job"]],
        }
    result = entry_point(spark, **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show()


def _has_parameter(entry_point: Callable, name: str) -> bool:
    return name in inspect.signature(entry_point).parameters


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry point and arguments from its signature."""
    parser = argparse.ArgumentParser(prog="voucherflow")
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, entry_point in ENTRY_POINTS.items():
        description = inspect.getdoc(entry_point)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog=(
                inspect.getdoc(Settings)
                if _has_parameter(entry_point, "settings")
                else None
            ),
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument(
            "--result", help="a new folder to save the returned rows to"
        )
        for parameter in list(inspect.signature(entry_point).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, help=_ARG_HELP[parameter.name])
    elif parameter.name == "output":
        parser.add_argument(
            "--output", help="the warehouse; without it, this is a trial run"
        )
    elif parameter.name == "certificates":
        parser.add_argument("--certificates", help=_ARG_HELP["certificates"])
    elif parameter.name == "days":
        parser.add_argument("--days", type=date.fromisoformat, nargs="+")
    elif parameter.name == "release":
        parser.add_argument("--release", type=int, nargs="+", metavar="ID")
    elif parameter.name == "settings":
        for field in fields(Settings):
            _add_option(parser, field.name, field.type)
    else:
        _add_option(parser, parameter.name, parameter.annotation)


def _add_option(parser: argparse.ArgumentParser, name: str, arg_type: type) -> None:
    parser.add_argument(
        f"--{name.replace('_', '-')}", type=_ARG_PARSERS.get(arg_type, arg_type)
    )
