"""Command-line interface: ``python -m quotelake COMMAND --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotelake.days import is_day
from quotelake.errors import QuoteLakeError
from quotelake.functions.text import DAY_FILE_NAME, RAW_PREFIX
from quotelake.operators.frames import wide_frame_to_lines
from quotelake.operators.indicators import DEFAULT_LOOKBACK_DAYS
from quotelake.operators.tickers import DEFAULT_BATCH_SIZE
from quotelake.operators.union import union_batches
from quotelake.plans import (
    bootstrap,
    chains,
    ingest,
    maintenance,
    refine,
    repair,
    reports,
    restore,
)
from quotelake.queries.catalog import Query, all_queries
from quotelake.runtime.session import build_session
from quotelake.schemas import DEFAULT_DATABASE, DEFAULT_TABLE
from quotelake.sources.lake import Lake
from quotelake.sources.object_store import ObjectStore
from quotelake.sources.raw_layer import RawLayer
from quotelake.sources.refined_table import register_refined_table
from quotelake.sources.tables import (
    read_as_stored,
    read_table,
    read_wide_parquet,
    stream_table,
)
from quotelake.streaming import arrivals, board, quotes

Command = Callable[[SparkSession, argparse.Namespace], object]

_PARSERS = {date: date.fromisoformat, int: int, float: float, str: str}
_DAY = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_DAILY_REPORTS = {
    "quotes": reports.quotes_for_day,
    "aggregates": reports.aggregates_for_day,
    "movers": reports.top_movers,
}
_TABLE_REPORTS = {"preview": reports.preview, "contents": reports.table_contents}
_STREAMS = {
    "raw": ("vendor_bars", quotes.upsert_raw),
    "board": ("vendor_bars", board.keep_board),
    "alerts": ("vendor_bars", quotes.alert_lists),
    "indicators": ("raw_quotes", quotes.refine_quotes),
    "aggregates": ("raw_quotes", quotes.aggregate_daily),
    "arrival-counts": ("arrival_notices", arrivals.count_arrivals),
    "bursts": ("arrival_notices", arrivals.group_bursts),
}

_OPTIONS = {
    "--tables": {"required": True, "help": "folder of the input tables"},
    "--root": {"required": True, "help": "root of the lake"},
    "--database": {
        "default": DEFAULT_DATABASE,
        "help": "database of the refined table",
    },
    "--table": {"default": DEFAULT_TABLE, "help": "name of the refined table"},
    "--by-ticker": {
        "action": "store_true",
        "help": "give each ticker a folder in each day",
    },
    "--raw-prefix": {
        "default": RAW_PREFIX,
        "help": "folder of the raw layer inside the lake",
    },
    "--batch-size": {
        "type": int,
        "default": DEFAULT_BATCH_SIZE,
        "help": "tickers per download",
    },
    "--wide": {
        "action": "append",
        "nargs": "+",
        "metavar": ("FILE", "DAY_OR_TICKER"),
        "help": "a wide Parquet frame to load instead of vendor_frames; after it, the day of a"
        " one-day download and the ticker of a flat frame; may be repeated, oldest first",
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter of the query; may be repeated",
    },
    "--lookback-days": {
        "type": int,
        "default": DEFAULT_LOOKBACK_DAYS,
        "help": "at least 7",
    },
    "--start": {**_DAY, "help": "first day"},
    "--end": {**_DAY, "help": "last day, inclusive"},
    "--day": {**_DAY, "help": "the day of a daily report"},
    "--input": {"required": True, "help": "the arrived file or day folder"},
    "--bucket": {
        "required": True,
        "help": "the bucket whose notices concern this lake",
    },
    "--file-name": {
        "default": DAY_FILE_NAME,
        "help": "name of a day file; * stands for any text",
    },
    "--interval": {"help": "keep running, with a batch every e.g. '1 minute'"},
    "--store": {
        "required": True,
        "help": "absolute path or URI that the buckets lie under",
    },
    "--buckets": {"required": True, "nargs": "+", "help": "the buckets to look at"},
    "--prefix": {"default": RAW_PREFIX, "help": "the prefix to scan"},
    "--max-files": {"type": int, "default": 0, "help": "files per bucket; 0 means all"},
    "--apply": {
        "action": "store_true",
        "help": "rewrite the files; the default is a dry run",
    },
    "--backup-prefix": {"help": "copy each original to BACKUP_PREFIX/KEY first"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--rows": {"type": int, "default": 50, "help": "how many rows to show"},
    "job": {"choices": list(_STREAMS)},
    "report": {"choices": [*_DAILY_REPORTS, *_TABLE_REPORTS]},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of those below",
    },
}
_RAW = ("--root", "--raw-prefix")
_LAKE = (*_RAW, "--database", "--table", "--by-ticker")
_REFINE = (*_LAKE, "--lookback-days")
_RANGE = ("--start", "--end")
_RESULT = ("--output", "--rows")


def _build_lake(args: argparse.Namespace) -> Lake:
    return Lake(
        **{f.name: getattr(args, f.name) for f in fields(Lake) if f.name in args}
    )


def _read_download_inputs(
    spark: SparkSession, args: argparse.Namespace
) -> list[DataFrame]:
    frames = []
    for batch_id, (path, *extra_args) in enumerate(args.wide or []):
        day = next(map(date.fromisoformat, filter(is_day, extra_args)), None)
        tickers = [arg for arg in extra_args if not is_day(arg)]
        frames.append(
            wide_frame_to_lines(read_wide_parquet(spark, path), tickers, batch_id, day)
        )
    lines = (
        union_batches(frames)
        if frames
        else read_table(spark, args.tables, "vendor_frames")
    )
    return [read_table(spark, args.tables, "ticker_lists"), lines]


def _build_buckets_df(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.createDataFrame(
        [(name,) for name in set(args.buckets)], "bucket string"
    )


def _get_cli_parameters(query: Query) -> dict[str, inspect.Parameter]:
    """Return the query parameters that can be parsed from command-line strings."""
    optional_params = list(inspect.signature(query).parameters.values())[2:]
    return {
        param.name: param for param in optional_params if param.annotation in _PARSERS
    }


def _import_raw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import the raw_quotes table into the lake's raw layer."""
    layer = RawLayer(spark, _build_lake(args).raw)
    layer.import_quotes(read_as_stored(spark, args.tables, "raw_quotes"))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> ingest.IngestReport:
    """Merge each listed ticker's latest bar into the raw layer."""
    return ingest.ingest_latest(*_read_download_inputs(spark, args), _build_lake(args))


def _backfill(spark: SparkSession, args: argparse.Namespace) -> ingest.BackfillReport:
    """Rebuild raw partitions from single-day downloads, by default from Monday to today."""
    return ingest.backfill_range(
        *_read_download_inputs(spark, args), _build_lake(args), args.start, args.end
    )


def _refine_day(spark: SparkSession, args: argparse.Namespace) -> str:
    """Refine the date partition of a newly arrived file."""
    return refine.refine_day(spark, _build_lake(args), args.input, args.lookback_days)


def _refine_range(spark: SparkSession, args: argparse.Namespace) -> refine.RefineReport:
    """Refine a date range, by default all dates."""
    return refine.refine_range(
        spark, _build_lake(args), args.start, args.end, args.lookback_days
    )


def _daily_close(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest and refine the day's quotes, then report the top gainers."""
    return chains.daily_close(
        *_read_download_inputs(spark, args), _build_lake(args), args.lookback_days
    )


def _recover(spark: SparkSession, args: argparse.Namespace) -> ingest.BackfillReport:
    """Backfill and refine a date range."""
    range_args = args.start, args.end, args.lookback_days
    return chains.backfill_and_refine(
        *_read_download_inputs(spark, args), _build_lake(args), *range_args
    )


def _bootstrap(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Bootstrap a new lake from wide-format downloads and report on each date partition."""
    settings = _build_lake(args), args.lookback_days, args.batch_size
    return bootstrap.bootstrap_lake(
        *_read_download_inputs(spark, args), *settings
    ).orderBy("dt")


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refine date partitions in response to file arrival notifications."""
    notifications = stream_table(spark, args.tables, "arrival_notices")
    arrivals.refine_on_arrival(
        notifications,
        _build_lake(args),
        args.bucket,
        args.lookback_days,
        interval=args.interval,
    ).awaitTermination()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates one of the lake's live tables."""
    source_table, start_job = _STREAMS[args.job]
    static_inputs = (
        [read_table(spark, args.tables, "ticker_lists")] if args.job == "alerts" else []
    )
    df = stream_table(spark, args.tables, source_table)
    start_job(
        df, *static_inputs, _build_lake(args), interval=args.interval
    ).awaitTermination()


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a standard report against the refined table."""
    if args.report in _DAILY_REPORTS and not args.day:
        raise ValueError(f"the report {args.report} needs --day")
    register_refined_table(spark, _build_lake(args))
    if args.report in _TABLE_REPORTS:
        return _TABLE_REPORTS[args.report](spark, _build_lake(args))
    return _DAILY_REPORTS[args.report](spark, _build_lake(args), args.day)


def _correct(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the vendor's corrections into the raw layer, and count them per day."""
    vendor_bars = read_table(spark, args.tables, "vendor_bars")
    changes = maintenance.merge_vendor_corrections(vendor_bars, _build_lake(args))
    return changes.groupBy("dt", "action").count().orderBy("dt", "action")


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rewrite the raw layer with one row per ticker and day."""
    return maintenance.compact_raw_layer(spark, _build_lake(args)).orderBy("dt")


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the failed data quality checks for each raw partition."""
    checks = maintenance.check_raw_layer(RawLayer(spark, _build_lake(args).raw).read())
    return checks.filter("NOT passed").orderBy("dt", "check_name")


def _repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find daily files with nanosecond timestamps and, with --apply, rewrite them."""
    selection = repair.Selection(
        args.prefix, args.start, args.end, args.max_files, args.file_name
    )
    return repair.repair_raw_files(
        ObjectStore(args.store),
        _build_buckets_df(spark, args),
        selection,
        args.apply,
        args.backup_prefix,
    ).by_bucket


def _restore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild missing and unreadable daily files from vendor bars."""
    store_and_buckets = ObjectStore(args.store), _build_buckets_df(spark, args)
    vendor_bars = read_table(spark, args.tables, "vendor_bars")
    return restore.restore_raw_files(*store_and_buckets, vendor_bars, args.prefix).days


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a query or analysis on the input tables."""
    query, kwargs = all_queries()[args.name], {}
    for name, _, raw_value in (setting.partition("=") for setting in args.set):
        if name not in _get_cli_parameters(query):
            raise ValueError(f"{args.name} has no parameter {name}")
        kwargs[name] = _PARSERS[_get_cli_parameters(query)[name].annotation](raw_value)
    return query(spark, args.tables, **kwargs)


_DOWNLOADS = ("--tables", "--wide")
_STORE = ("--store", "--buckets", "--prefix")
_REPAIR = (*_STORE, "--file-name", *_RANGE, "--max-files", "--apply", "--backup-prefix")
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "import-raw": (_import_raw, ("--tables", *_RAW)),
    "ingest": (_ingest, (*_DOWNLOADS, *_RAW)),
    "backfill": (_backfill, (*_DOWNLOADS, *_RAW, *_RANGE)),
    "refine-day": (_refine_day, (*_REFINE, "--input")),
    "refine-range": (_refine_range, (*_REFINE, *_RANGE)),
    "daily-close": (_daily_close, (*_DOWNLOADS, *_REFINE, *_RESULT)),
    "recover": (_recover, (*_DOWNLOADS, *_REFINE, *_RANGE)),
    "bootstrap": (_bootstrap, (*_DOWNLOADS, *_REFINE, "--batch-size", *_RESULT)),
    "watch": (_watch, ("--tables", *_REFINE, "--bucket", "--file-name", "--interval")),
    "stream": (_stream, ("job", "--tables", *_RAW, "--file-name", "--interval")),
    "report": (_report, ("report", *_LAKE, "--day", *_RESULT)),
    "correct": (_correct, ("--tables", *_RAW, *_RESULT)),
    "compact": (_compact, (*_RAW, *_RESULT)),
    "validate": (_validate, (*_RAW, *_RESULT)),
    "repair": (_repair, (*_REPAIR, *_RESULT)),
    "restore": (_restore, ("--tables", *_STORE, *_RESULT)),
    "query": (_query, ("name", "--tables", "--set", *_RESULT)),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quotelake")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
    help_lines = []
    for name, query in all_queries().items():
        defaults = (
            f"[{p.name}={p.default}]" for p in _get_cli_parameters(query).values()
        )
        help_lines += [" ".join([name, *defaults]), f"    {query.__doc__}"]
    commands.choices["query"].epilog = "\n".join(help_lines)
    commands.choices["query"].formatter_class = argparse.RawDescriptionHelpFormatter
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print or write its result."""
    parser = _parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quotelake").setLevel(logging.INFO)
    try:
        result = args.run(build_session(), args)
    except (QuoteLakeError, ValueError) as error:
        parser.exit(1, f"quotelake: {error}\n")
    if not isinstance(result, DataFrame):
        print(result or "done")
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
