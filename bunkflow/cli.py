"""CLI entry point: `python -m bunkflow JOB --source FOLDER [options]`. Options map to the job's keyword arguments."""

import argparse
import inspect
import logging
import re
from collections.abc import Sequence
from datetime import date, datetime

from bunkflow.jobs import JOBS
from bunkflow.plans.tables.corrections import Correction
from bunkflow.session import build_session
from bunkflow.sources.schemas import SchemaError
from bunkflow.sources.store import FORMAT_OPTIONS, Store


def id_list(text: str) -> list[int]:
    return [int(part) for part in text.split(",")]


def name_list(text: str) -> list[str]:
    return text.split(",")


def row_counts(text: str) -> dict[str, int]:
    return {
        table: int(count)
        for table, count in (part.split("=") for part in text.split(","))
    }


def date_list(text: str) -> list[date]:
    return [date.fromisoformat(part) for part in text.split(",") if part]


def key_list(text: str) -> list[tuple[int, ...]] | str:
    """Parse simple (`3,5`) or composite (`3:7,5:9`) keys. Other input is treated as the path to a Parquet key file."""
    if not re.fullmatch(r"[-\d:,]+", text):
        return text
    return [tuple(map(int, key.split(":"))) for key in text.split(",")]


def correction_list(text: str) -> list[Correction]:
    parts = (correction.split(maxsplit=3) for correction in text.split(";"))
    return [
        Correction(action, table, key_list(keys), *value)
        for action, table, keys, *value in parts
    ]


_PARSER_BY_NAME = {
    "ids": id_list,
    "names": name_list,
    "counts": row_counts,
    "holidays": date_list,
    "keys": key_list,
    "corrections": correction_list,
}
_PARSER_BY_TYPE = {
    int: int,
    int | None: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}
# Without a target, a job's tables would be lost on exit. The default dates are only valid for the default `now`.
_ALWAYS_REQUIRED = {"target", "cutoff", "arrival", "departure"}
_HELP = {
    "source": "folder of the operational tables, or a JDBC URL",
    "target": "folder to store the job's tables in",
    "destination": "JDBC URL of the database to append to",
    "other": "a second source, to compare with",
    "cutoff": "the first day that no longer counts as the past, such as 2024-07-01",
    "now": "the moment to work at, such as 2025-06-15T12:00:00 (default: the current time)",
    "batch": "a name for this batch of rows; a batch whose name is already stored is not stored again",
    "count": "rows to draw (default: as many as the source table has)",
    "files_per_batch": "the most new files to take into one batch (default: all)",
    "ids": "ids to work on, such as 3,5,8 (default: those in the request log)",
    "names": "the tables to change, such as hostel,rooms (default: client cards, reservations and service lines)",
    "holidays": "the days to mark as holidays, such as 2026-01-01,2026-05-01 (default: those of 2025)",
    "archive": "folder of the archive (default: inside the target)",
    "action": "fetch, update, shift or delete",
    "keys": "keys such as 3,5 or, for two columns, 3:7,5:9; or a Parquet file of them",
    "value": "what an update sets (default: null, or the column in the file of keys)",
    "corrections": "ACTION TABLE KEYS [VALUE], separated by semicolons, such as 'delete seat 3,5;update price 7 900'",
    "counts": "draws per table, such as employee=10,hostel=4 (default: as many as the source has rows)",
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="bunkflow", description="Spark jobs for the data of a hostel chain."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--output",
            help="folder to store the returned rows in (default: print the first ones)",
        )
        subparser.add_argument(
            "--output-format", choices=list(FORMAT_OPTIONS), default="parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print or write its result."""
    options = vars(build_parser().parse_args(argv))
    job, output, output_format = (
        options.pop(name) for name in ("job", "output", "output_format")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("bunkflow").setLevel(logging.INFO)
    spark = build_session(f"bunkflow {job.__name__}")
    try:
        result_df = job(spark, **options)
    except (SchemaError, FileNotFoundError) as error:
        raise SystemExit(f"bunkflow: {error}") from error
    if output is None:
        result_df.show(truncate=60)
    else:
        Store(spark, output).table(job.__name__, file_format=output_format).replace(
            result_df
        )


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name = parameter.name
    required = parameter.default is parameter.empty or name in _ALWAYS_REQUIRED
    subparser.add_argument(
        f"--{name.replace('_', '-')}",
        type=_PARSER_BY_NAME.get(name)
        or _PARSER_BY_TYPE.get(parameter.annotation, str),
        required=required,
        default=(
            datetime.now().replace(microsecond=0)
            if name == "now"
            else parameter.default
        ),
        help=_HELP.get(
            name,
            None if required or parameter.default is None else "default: %(default)s",
        ),
    )
