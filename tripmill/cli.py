"""Run the jobs and reports from a shell or a scheduler. The exit status is 1 if a job or a check fails."""

import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tripmill.lakehouse import Lakehouse
from tripmill.menu import FEED_STREAMS, REPORTS, ReportInputs
from tripmill.plans import increments, maintenance
from tripmill.plans.curate import curate
from tripmill.plans.full_run import run_all
from tripmill.plans.gate import FILE_FAILURE_THRESHOLDS, apply_file_quality_gate
from tripmill.plans.ingest import ingest
from tripmill.plans.migration import MigrationError, migrate
from tripmill.plans.new_files import load_new_files
from tripmill.plans.outlier_flags import refresh_outliers
from tripmill.plans.publish import publish
from tripmill.quality import thresholds
from tripmill.quality.consistency import reconcile_layers
from tripmill.quality.expectations import EXPECTATIONS, Expectation, check_expectations
from tripmill.quality.quarantine import quarantine
from tripmill.quality.repeats import diff_upload_versions
from tripmill.reports.dashboard import publish_cube
from tripmill.session import materialize, start_session
from tripmill.settings import (
    OUTLIER_RULE,
    PERIOD,
    REPORT_MONTH,
    YEARS,
    OutlierRule,
    Period,
    Settings,
    TableNames,
)
from tripmill.sources.datasets import literal_path
from tripmill.sources.drifting import BrokenUploadError
from tripmill.sources.landing import NoUploadsError
from tripmill.streaming import layers
from tripmill.streaming.feeds import TriggerConfig

log = logging.getLogger("tripmill")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    settings = _build_settings(args)
    try:
        return args.command(Lakehouse(spark or start_session(), settings), args) or 0
    except (NoUploadsError, BrokenUploadError, MigrationError) as error:
        log.error("%s", error)
        return 1


def _ingest(lake: Lakehouse, args: Namespace) -> None:
    """Copy uploads to the landing zone and overwrite Bronze."""
    _show(ingest(lake, args.verify), args)


def _curate(lake: Lakehouse, args: Namespace) -> None:
    """Rebuild Silver from Bronze and audit the result."""
    report = curate(lake)
    _show(lake.spark.createDataFrame(report.preview, lake.silver.read().schema), args)
    print(
        json.dumps(
            {"outlier_threshold": report.outlier_threshold, **report.audit},
            indent=2,
            default=str,
        )
    )


def _publish(lake: Lakehouse, args: Namespace) -> None:
    """Rebuild both Gold tables from Silver."""
    _show(publish(lake), args)


def _run(lake: Lakehouse, args: Namespace) -> None:
    """Run ingest, curate and publish, then report both Gold metrics."""
    _show(run_all(lake, args.resume), args)


def _load_new(lake: Lakehouse, args: Namespace) -> None:
    """Append unprocessed files to Bronze and quarantine invalid ones."""
    _show(load_new_files(lake, args.retry_quarantined), args)


def _add(lake: Lakehouse, args: Namespace) -> None:
    """Append the named uploads to Bronze and propagate the changes to Silver and Gold."""
    increments.append_uploads(lake, args.file_names)
    _update(lake, args)


def _revise(lake: Lakehouse, args: Namespace) -> None:
    """Load revised versions of the named uploads and propagate the changes to Silver and Gold."""
    increments.reload_months(lake, args.file_names)
    _update(lake, args)


def _update(lake: Lakehouse, args: Namespace) -> None:
    """Incrementally update Silver and Gold from changes in Bronze."""
    increments.update_silver(lake)
    increments.merge_hourly_passengers(lake)
    _show(increments.merge_monthly_amount(lake).orderBy("pickup_month"), args)


def _backfill(lake: Lakehouse, args: Namespace) -> None:
    """Backfill the tables to cover an extended --years and --period range."""
    months_df = increments.backfill(lake)
    increments.merge_hourly_passengers(lake)
    _show(months_df, args)


def _refresh_outliers(lake: Lakehouse, args: Namespace) -> None:
    """Recompute the outlier threshold and update the outlier flags in Silver."""
    _show(refresh_outliers(lake).by_month().orderBy("pickup_month"), args)


def _summarize(lake: Lakehouse, args: Namespace) -> None:
    """Store monthly summaries of trip totals and show the cumulative outlier threshold by month."""
    months = args.months and [
        month for period in args.months for month in period.months
    ]
    summaries = thresholds.summarize_months(lake, months)
    _show(
        thresholds.running_thresholds(summaries, lake.settings.outliers.quantile), args
    )


def _cube(lake: Lakehouse, args: Namespace) -> None:
    """Rebuild the self-service cube from Silver."""
    _show(publish_cube(lake), args)


def _quarantine(lake: Lakehouse, args: Namespace) -> None:
    """Store the trips rejected by curation, along with the rules they failed."""
    _show(quarantine(lake).groupBy("failed_rules").count(), args)


def _check(lake: Lakehouse, args: Namespace) -> int:
    """Evaluate the data quality expectations and store the results."""
    result = check_expectations(lake, args.expectations)
    _show(result.verdicts, args)
    return 0 if result.passed else 1


def _verify(lake: Lakehouse, args: Namespace) -> int:
    """Reconcile Silver against Bronze and Gold against Silver for each month."""
    reconciliation_df = materialize(reconcile_layers(lake))
    _show(reconciliation_df.orderBy("pickup_month"), args)
    return (
        0
        if reconciliation_df.where(
            "NOT (silver_is_current AND gold_is_current)"
        ).isEmpty()
        else 1
    )


def _compact(lake: Lakehouse, args: Namespace) -> None:
    """Compact a table's small files and print its orphaned folders."""
    table = lake.table(getattr(lake.settings.tables, args.role))
    maintenance.compact(table, args.target_mib << 20)
    for folder in maintenance.find_orphaned_folders(table):
        print(folder)


def _gate(lake: Lakehouse, args: Namespace) -> None:
    """Rebuild Silver and Gold from files that pass the quality gate, and hold the rest for review."""
    _show(
        apply_file_quality_gate(
            lake, FILE_FAILURE_THRESHOLDS | dict(args.limit)
        ).orderBy("status", "source_file"),
        args,
    )


def _migrate(lake: Lakehouse, args: Namespace) -> None:
    """Migrate every table to --table-format, cutting readers over only after verifying that its rows match."""
    _show(migrate(lake), args)


def _load_zones(lake: Lakehouse, args: Namespace) -> None:
    """Overwrite the zone lookup table."""
    _show(
        maintenance.load_zones(lake, lake.spark.read.parquet(literal_path(args.path))),
        args,
    )


def _diff(lake: Lakehouse, args: Namespace) -> None:
    """Show the records removed and added by a revised upload."""
    old_df, new_df = (
        lake.spark.read.parquet(literal_path(path)) for path in (args.old, args.new)
    )
    _show(diff_upload_versions(old_df, new_df), args)


def _report(lake: Lakehouse, args: Namespace) -> None:
    """Compute a report from the stored tables."""
    _show(REPORTS[args.name](ReportInputs(lake)), args)


def _follow(lake: Lakehouse, args: Namespace) -> None:
    """Stream files from the landing zone into Bronze."""
    layers.start_bronze_stream(lake, _build_trigger_config(args)).awaitTermination()


def _stream(lake: Lakehouse, args: Namespace) -> None:
    """Run a streaming query that updates a table from a directory of incoming trips."""
    FEED_STREAMS[args.name](
        lake, args.feed_path, _build_trigger_config(args)
    ).awaitTermination()


def _build_trigger_config(args: Namespace) -> TriggerConfig:
    return TriggerConfig(args.every, args.max_files, args.compact_every)


def _show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _build_settings(args: Namespace) -> Settings:
    path_overrides = {
        name: vars(args)[name]
        for name in ("upload_path", "landing_path", "warehouse_path")
        if vars(args)[name]
    }
    return Settings.under(
        args.root,
        **path_overrides,
        tables=TableNames(**dict(args.table)),
        years=tuple(args.years),
        period=args.period,
        report_month=args.report_month,
        outliers=OutlierRule(
            args.outlier_quantile, args.rank_error, args.frozen_threshold
        ),
        table_format=args.table_format,
    )


def _parse_table_name(text: str) -> tuple[str, str]:
    role, _, name = text.partition("=")
    if role not in asdict(TableNames()) or not name:
        raise ArgumentTypeError(
            f"expected ROLE=NAME with a role among {', '.join(asdict(TableNames()))}"
        )
    return role, name


def _parse_limit(text: str) -> tuple[str, float]:
    check, _, max_failure_rate = text.rpartition("=")
    if not check:
        raise ArgumentTypeError(
            f"expected CHECK=SHARE with a condition in SQL or one of {', '.join(FILE_FAILURE_THRESHOLDS)}"
        )
    return check, float(max_failure_rate)


def _load_expectations(path: str) -> list[Expectation]:
    try:
        return [Expectation(**fields) for fields in json.loads(Path(path).read_text())]
    except (OSError, TypeError, ValueError) as error:
        raise ArgumentTypeError(str(error)) from error


def _build_shared_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    add_option = parser.add_argument_group("settings").add_argument
    add_option(
        "--root",
        required=True,
        help="shared folder that holds uploads/, landing/ and warehouse/",
    )
    for folder in ("upload", "landing", "warehouse"):
        add_option(
            f"--{folder}-path",
            help=f"use this {folder} folder instead of the one under the root",
        )
    add_option(
        "--table",
        type=_parse_table_name,
        action="append",
        default=[],
        metavar="ROLE=NAME",
        help="rename a table",
    )
    add_option(
        "--table-format",
        default=Settings.table_format,
        help="such as orc (default: %(default)s)",
    )
    add_option(
        "--years",
        type=int,
        nargs="+",
        default=YEARS,
        help="years of the files to load (default: %(default)s)",
    )
    add_option(
        "--period",
        type=Period.parse,
        default=PERIOD,
        help="pickups to keep, end excluded (default: %(default)s)",
    )
    add_option(
        "--report-month",
        type=Period.parse,
        default=REPORT_MONTH,
        metavar="YYYY-MM",
        help="of the hourly metric",
    )
    add_option(
        "--outlier-quantile",
        type=float,
        default=OUTLIER_RULE.quantile,
        help="default: %(default)s",
    )
    add_option(
        "--rank-error",
        type=float,
        default=OUTLIER_RULE.rank_error,
        help="0 is exact (default: %(default)s)",
    )
    add_option(
        "--frozen-threshold",
        type=float,
        default=OUTLIER_RULE.frozen_threshold,
        help="streams flag totals above it",
    )
    add_option(
        "--rows",
        type=int,
        default=50,
        help="how many rows of the result to print (default: %(default)s)",
    )
    add_option(
        "--output",
        help="write the whole result as Parquet to this new folder instead of printing it",
    )
    return parser


def _build_parser() -> ArgumentParser:
    epilog = "@FILE stands for the arguments in that file, one on each line."
    parser = ArgumentParser(
        prog="tripmill", description=__doc__, epilog=epilog, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    shared_parser = _build_shared_parser()

    def add_command(
        name: str, handler: Callable[[Lakehouse, Namespace], int | None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[shared_parser],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("ingest", _ingest).add_argument(
        "--verify", action="store_true", help="compare all landed files again"
    )
    add_command("curate", _curate)
    add_command("publish", _publish)
    add_command("run", _run).add_argument(
        "--resume", action="store_true", help="finish the last run if it stopped"
    )
    add_command("load-new", _load_new).add_argument(
        "--retry-quarantined", action="store_true", help="try these again"
    )
    add_command("add", _add).add_argument("file_names", nargs="+")
    add_command("revise", _revise).add_argument("file_names", nargs="+")
    add_command("update", _update)
    add_command("backfill", _backfill)
    add_command("refresh-outliers", _refresh_outliers)
    add_command("summarize", _summarize).add_argument(
        "--months", type=Period.parse, nargs="+", help="redo only these"
    )
    add_command("cube", _cube)
    add_command("quarantine", _quarantine)
    add_command("check", _check).add_argument(
        "--expectations",
        type=_load_expectations,
        default=EXPECTATIONS,
        metavar="FILE",
        help="a JSON list of your own",
    )
    add_command("verify", _verify)
    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument(
        "role",
        choices=asdict(TableNames()),
        metavar="ROLE",
        help=", ".join(asdict(TableNames())),
    )
    compact_parser.add_argument(
        "--target-mib",
        type=int,
        default=maintenance.TARGET_FILE_BYTES >> 20,
        help="size of a file",
    )
    add_command("gate", _gate).add_argument(
        "--limit", type=_parse_limit, action="append", default=[], metavar="CHECK=SHARE"
    )
    add_command("migrate", _migrate)
    add_command("load-zones", _load_zones).add_argument(
        "path", help="Parquet with location_id and borough"
    )
    diff_parser = add_command("diff", _diff)
    diff_parser.add_argument("old", help="path of the first issue")
    diff_parser.add_argument("new", help="path of the revised issue")
    add_command("report", _report).add_argument(
        "name", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS)
    )
    follow_parser = add_command("follow", _follow)
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=FEED_STREAMS)
    stream_parser.add_argument(
        "feed_path",
        help="Parquet files with the source columns, source_file and ingestion_timestamp",
    )
    for command_parser in (follow_parser, stream_parser):
        command_parser.add_argument(
            "--every",
            help="keep running at this interval, such as '5 minutes'; else end when done",
        )
        command_parser.add_argument(
            "--max-files", type=int, help="the most files in one batch"
        )
        command_parser.add_argument(
            "--compact-every",
            type=int,
            metavar="BATCHES",
            help="merge the table's small files",
        )
    return parser
