"""Import, summarise, query, export and back up wildlife sightings."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from fractions import Fraction

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fieldtally.catalog import REPORTS, STREAMS
from fieldtally.exports.requests import execute_request
from fieldtally.exports.responses import WRITERS
from fieldtally.exports.whole_tables import FORMATS, export_table
from fieldtally.functions.dates import now
from fieldtally.functions.selections import Box, LastYears, Period, Region
from fieldtally.ingest.backups import DEFAULT_KEEP, Backups
from fieldtally.ingest.importing import DEFAULT_MAX_DROP_PCT, import_delivery
from fieldtally.ingest.publishing import create_warehouse
from fieldtally.ingest.summarising import store_summaries
from fieldtally.ingest.validation import delivery_rejects
from fieldtally.plans.monitoring import data_quality_alerts, import_alerts
from fieldtally.plans.summaries import SUMMARIES
from fieldtally.presets import ALL_GRADES, REGIONS
from fieldtally.schemas import SNAPSHOT_TABLES
from fieldtally.session import build_session
from fieldtally.sources.run_log import DEFAULT_LEASE, LockError
from fieldtally.sources.store import Store
from fieldtally.streaming.arrivals import Pace
from fieldtally.views import register_views

MAX_DISPLAY_ROWS = 100


def _parse_setting(default, text: str):
    """A report's argument from its text, in the type of its default.

    Commas separate the items of a list, period or box. A clade is written as name:id, and a region as a box
    followed optionally by a clade's id and by grades.
    """
    items = text.split(",")
    match default:
        case bool():
            return text == "true"
        case datetime():
            instant = datetime.fromisoformat(text)
            return instant.replace(tzinfo=instant.tzinfo or timezone.utc)
        case Period() | LastYears():
            return Period(*map(date.fromisoformat, items))
        case Box():
            return Box(*map(float, items))
        case dict() if default is not REGIONS:
            return {
                name: int(clade_id)
                for name, clade_id in (item.split(":") for item in items)
            }
        case dict():
            box = items[:4]
            clade = items[4:5]
            grades = items[5:]
            return {
                "chosen": Region(
                    Box(*map(float, box)), tuple(grades) or ALL_GRADES, *map(int, clade)
                )
            }
        case tuple():
            return tuple(map(type(default[0]), items))
        case str() | float() | Fraction():
            return type(default)(text)
    return int(text)


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a report with its settings. A period that rolls ends on the day ``as_of``, by default today."""
    report = REPORTS[options.name]
    _spark, _source, *parameters = inspect.signature(report).parameters.values()
    accepted = {parameter.name: parameter.default for parameter in parameters}
    is_dated = "as_of" in accepted or isinstance(accepted.get("period"), LastYears)
    defaults = accepted | ({"as_of": now()} if is_dated else {})
    chosen = dict(defaults)
    for name, _, text in (setting.partition("=") for setting in options.settings):
        if name not in defaults:
            raise ValueError(
                f"{options.name} has no setting {name!r}; choose from {list(defaults)}"
            )
        try:
            chosen[name] = _parse_setting(defaults[name], text)
        except (TypeError, ValueError) as error:
            raise ValueError(
                f"{text!r} does not fit {name}, whose default is {defaults[name]}"
            ) from error
    if isinstance(chosen.get("period"), LastYears):
        chosen["period"] = replace(chosen["period"], as_of=chosen["as_of"].date())
    return report(spark, options.source, **{name: chosen[name] for name in accepted})


def _request(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return execute_request(spark, options.source, options.table, options.request)


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    register_views(spark, options.source)
    return spark.sql(options.statement)


def _rejects(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return delivery_rejects(spark, options.delivery)


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return STREAMS[options.name](
        spark, options.folder, options.store, Pace(interval=options.interval)
    )


def _alerts(spark: SparkSession, options: argparse.Namespace) -> int:
    alerts = import_alerts(spark, options.source).union(
        data_quality_alerts(spark, options.source)
    )
    firing = alerts.filter("firing").collect()
    for alert in firing:
        print(
            f"{alert.severity}: {alert.rule_name} is {alert.value:g}, above {alert.threshold:g}"
        )
    return 1 if firing else 0


def _init(spark: SparkSession, options: argparse.Namespace) -> None:
    create_warehouse(spark, options.warehouse)


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    lease = timedelta(minutes=options.lease_minutes)
    run = import_delivery(
        spark, options.delivery, options.warehouse, options.max_drop_pct, lease
    )
    print(f"import {run.id} {run.status}")


def _summarise(spark: SparkSession, options: argparse.Namespace) -> None:
    store_summaries(
        spark, options.warehouse, options.warehouse, options.names or SUMMARIES
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    export_table(
        spark,
        options.source,
        options.format,
        options.table,
        options.folder,
        options.request,
        options.derived,
    )


def _backup(spark: SparkSession, options: argparse.Namespace) -> None:
    backups = Backups(spark, options.folder, options.keep)
    backups.take(options.warehouse, now().date())
    for path in backups.expired_paths():
        print(path)


def _restore(spark: SparkSession, options: argparse.Namespace) -> None:
    Backups(spark, options.folder).restore(options.warehouse, options.day)


def _sizes(spark: SparkSession, options: argparse.Namespace) -> None:
    live = Store.at(spark, options.warehouse).live()
    for name in sorted(live):
        print(f"{name}\t{sum(live.part_sizes(name))}")


def _retired(spark: SparkSession, options: argparse.Namespace) -> None:
    for path in Store.at(spark, options.warehouse).retired_paths():
        print(path)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fieldtally", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, purpose: str, *arguments: str, gives_rows: bool = False
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.removeprefix("_"), help=purpose, description=purpose
        )
        added.set_defaults(run=run)
        for argument in arguments:
            added.add_argument(argument)
        if gives_rows:
            added.add_argument(
                "--output",
                help=f"a new folder for all rows; otherwise {MAX_DISPLAY_ROWS} are shown",
            )
            added.add_argument(
                "--format",
                choices=WRITERS,
                default="csv",
                help="of the files in that folder",
            )
        return added

    command(_init, "create a warehouse with empty tables and summaries", "warehouse")
    importing = command(
        _import, "import a folder of four gzipped files", "delivery", "warehouse"
    )
    importing.add_argument(
        "--max-drop-pct",
        type=int,
        default=DEFAULT_MAX_DROP_PCT,
        help="allowed fall in sightings",
    )
    lease_minutes = DEFAULT_LEASE / timedelta(minutes=1)
    importing.add_argument(
        "--lease-minutes",
        type=float,
        default=lease_minutes,
        help="until a silent run is dead",
    )
    command(
        _rejects, "list the malformed lines of a delivery", "delivery", gives_rows=True
    )
    summarising = command(_summarise, "rebuild summaries", "warehouse")
    summarising.add_argument(
        "names", nargs="*", help=f"some of {', '.join(SUMMARIES)}; by default all"
    )
    streaming = command(
        _stream,
        "take new files into a stream's table",
        "folder",
        "store",
        gives_rows=True,
    )
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument(
        "--interval",
        help="such as '10 minutes', to keep watching instead of only catching up",
    )

    reporting = command(_report, "run a report", "source", gives_rows=True)
    reporting.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    reporting.add_argument(
        "settings",
        nargs="*",
        metavar="setting=value",
        help="such as grades=research,casual",
    )
    command(
        _request,
        "filter a table or summary",
        "source",
        "table",
        "request",
        gives_rows=True,
    )
    command(
        _sql,
        "run a Spark SQL statement on the tables and summaries",
        "source",
        "statement",
        gives_rows=True,
    )
    command(
        _alerts, "print the alerts that fire, and exit with 1 if any does", "source"
    )

    exporting = command(
        _export, "export a whole table to a new folder", "source", "folder"
    )
    exporting.add_argument("--format", choices=FORMATS, default="csv")
    exporting.add_argument("--table", choices=SNAPSHOT_TABLES, default="sightings")
    exporting.add_argument(
        "--request", default="", help="export only the rows that this request selects"
    )
    exporting.add_argument(
        "--derived",
        action="store_true",
        help="add a sighting's point or a taxon's parent",
    )
    backing_up = command(
        _backup,
        "take today's backup, and print the expired ones",
        "warehouse",
        "folder",
    )
    backing_up.add_argument("--keep", type=int, default=DEFAULT_KEEP)
    restoring = command(
        _restore, "replace what is live with a backup", "folder", "warehouse"
    )
    restoring.add_argument(
        "--day", type=date.fromisoformat, help="by default the newest"
    )
    command(_sizes, "print the bytes that each live table takes up", "warehouse")
    command(_retired, "print the paths that no version needs any more", "warehouse")
    return parser


def _run(options: argparse.Namespace) -> int:
    outcome = options.run(SparkSession.getActiveSession() or build_session(), options)
    if not isinstance(outcome, DataFrame):
        return outcome or 0
    if options.output:
        WRITERS[options.format](outcome, options.output)
    else:
        outcome.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    try:
        return _run(build_parser().parse_args(arguments))
    except (AnalysisException, LockError, OSError, ValueError) as error:
        print(f"fieldtally: {str(error).strip().splitlines()[0]}", file=sys.stderr)
        return 1
