"""Command-line interface: `python -m gaugehouse JOB DATA_DIR [options]`."""

import argparse
import inspect
import logging
import re
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime, timedelta

from gaugehouse.catalog import jobs
from gaugehouse.session import materialize, start_session

log = logging.getLogger("gaugehouse")

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}

_OPTION_HELP = {
    "output_dir": "where changes go; DATA_DIR to change the tables in place (default: a trial run on a copy)",
    "station_ids": "may be repeated (default: the table of requests)",
    "as_of": "the clock, in ISO 8601 (default: now)",
    "fetched_since": "leave out the observation responses that were fetched before this instant",
    "base_url": "the address of the station service",
    "database_url": "the JDBC address of the database",
    "landing_dir": "the folder in which responses appear",
    "query": "a Spark SQL statement",
}


def duration(text: str) -> timedelta:
    """Parse a duration such as 90s, 15m, 6h or 7d."""
    if not (match := re.fullmatch(r"(\d+)([smhd])", text)):
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def setting(text: str) -> tuple[str, str]:
    """Parse a name=value setting."""
    name, value = text.split("=", 1)
    return name, value


# Parsers for job parameters, keyed by type annotation. Parameters of other types can only be passed from Python.
_OPTION_PARSERS = {
    int: int,
    int | None: int,
    float: float,
    str: str,
    str | None: str,
    datetime: datetime.fromisoformat,
    datetime | None: datetime.fromisoformat,
    timedelta: duration,
    timedelta | None: duration,
}


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    """Expose each keyword parameter of a job as a CLI option of the same name."""
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        help_text = _OPTION_HELP.get(name, f"default: {parameter.default}")
        if name == "station_ids":
            subparser.add_argument(
                "--station-id", dest=name, action="append", metavar="ID", help=help_text
            )
        elif converter := _OPTION_PARSERS.get(parameter.annotation):
            required = parameter.default is inspect.Parameter.empty
            subparser.add_argument(
                "--" + name.replace("_", "-"),
                type=converter,
                required=required,
                help=help_text,
            )


def _add_common_options(subparser: argparse.ArgumentParser) -> None:
    common = subparser.add_argument_group("options of all jobs")
    common.add_argument(
        "--save", metavar="FOLDER", help="write the whole result to this new folder"
    )
    common.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "orc", "json", "csv"],
        help="for --save",
    )
    common.add_argument(
        "--show", metavar="N", type=int, default=20, help="rows to print without --save"
    )
    common.add_argument(
        "--fail-if",
        metavar="SQL",
        help="exit with status 1 if any row of the result meets this",
    )
    common.add_argument(
        "--conf",
        metavar="NAME=VALUE",
        type=setting,
        action="append",
        help="a Spark setting",
    )
    common.add_argument(
        "--log-level", default="INFO", choices=["INFO", "WARNING", "ERROR"]
    )


def _build_parser(offered: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gaugehouse", description="Load, check and report on station readings."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in offered.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog="Instants are written in ISO 8601, and durations like 90s, 15m, 6h or 7d.",
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "data_dir", metavar="DATA_DIR", help="the folder that holds the tables"
        )
        _add_job_options(subparser, job)
        _add_common_options(subparser)
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> int:
    """Run a job from `offered` (default: the warehouse jobs), print or save its result, and return the exit code."""
    offered = offered or jobs()
    args = _build_parser(offered).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(args.log_level)

    job = offered[args.job]
    parameters = inspect.signature(job).parameters
    options = {
        name: value
        for name, value in vars(args).items()
        if name in parameters and value is not None
    }
    if "as_of" in parameters:
        options.setdefault("as_of", datetime.now(UTC))
    result = job(
        start_session(f"gaugehouse {args.job}", dict(args.conf or ())), **options
    )

    if args.fail_if:
        result = materialize(result)
    if args.save:
        result.write.save(args.save, args.format, header=True)
    else:
        result.show(args.show, truncate=False)
    if args.fail_if and (violation_count := result.where(args.fail_if).count()):
        log.error("%d rows meet the condition %s", violation_count, args.fail_if)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
