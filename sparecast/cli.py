"""Command-line interface. Every command reads the tables in `--input` and writes under `--output`."""

from __future__ import annotations

import logging
import tomllib
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from sparecast.config import Settings
from sparecast.errors import SparecastError
from sparecast.jobs import backtests, cycle, exports
from sparecast.jobs.database_sync import PUBLISHED_TABLE, run_database_replenishment
from sparecast.jobs.demand_refresh import DemandTable, refresh_demand
from sparecast.jobs.line_review import review_lines
from sparecast.jobs.model_selection import load_forecasts
from sparecast.jobs.replenishment import review_brand_sheet
from sparecast.jobs.visit_log import VisitLog
from sparecast.periods import Calendar
from sparecast.plans import Planning
from sparecast.queries.listing import all_queries
from sparecast.session import build_session
from sparecast.sources.database import Database
from sparecast.sources.erp import ErpSource
from sparecast.sources.snapshots import SnapshotStore
from sparecast.streaming.alerts import AlertLog, start_reorder_alerts
from sparecast.streaming.batches import StreamOptions
from sparecast.streaming.demand import DemandLog, start_monthly_demand
from sparecast.streaming.lead_times import DeliveryLog, start_lead_times
from sparecast.streaming.visits import start_visit_log

logger = logging.getLogger("sparecast")

Handler = Callable[[Planning, SnapshotStore, Namespace], object]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return 0 on success, or 1 if its input or settings are invalid."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        overrides = (
            tomllib.loads(args.settings.read_text(encoding="utf-8"))
            if args.settings
            else {}
        )
        if args.horizon is not None:
            overrides["horizon"] = args.horizon
        settings = Settings(Calendar(args.run_date, args.history_start)).overridden(
            overrides
        )
        erp = ErpSource(spark or build_session(), args.input)
        erp.require(*erp.present_tables())
        args.handler(
            Planning(erp, settings), SnapshotStore(erp.spark, args.output), args
        )
    except SparecastError as error:
        logger.error("%s", error)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    common = ArgumentParser(add_help=False)
    common.add_argument("--input", required=True, help="folder of input tables")
    common.add_argument("--output", required=True, help="folder for results")
    common.add_argument(
        "--run-date",
        required=True,
        type=date.fromisoformat,
        help="last day that counts",
    )
    common.add_argument(
        "--history-start",
        required=True,
        type=date.fromisoformat,
        help="first day of monthly demand",
    )
    common.add_argument(
        "--horizon", type=int, help="months to forecast and to hold out"
    )
    common.add_argument(
        "--settings", type=Path, help="TOML file that overrides rules and thresholds"
    )
    parser = ArgumentParser(
        prog="sparecast", description="Demand forecasting and replenishment planning."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, summary: str, handler: Handler) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=summary
        )
        subparser.set_defaults(handler=handler)
        return subparser

    _add_planning_commands(add_command)
    _add_export_commands(add_command)
    _add_incremental_commands(add_command)
    return parser


def _make_job_handler(job: Callable[..., object], *option_names: str) -> Handler:
    """Return a handler that calls `job` with the planning context, the store and the named CLI option values."""
    return lambda planning, store, args: job(
        planning, store, *(getattr(args, name) for name in option_names)
    )


def _add_planning_commands(
    add_command: Callable[[str, str, Handler], ArgumentParser],
) -> None:
    cycle_parser = add_command(
        "cycle",
        "run the stages that have not finished for the run date",
        _make_job_handler(cycle.run_cycle, "stop_after"),
    )
    cycle_parser.add_argument(
        "--stop-after", choices=cycle.STAGES, default=cycle.STAGES[-1]
    )

    stage_parser = add_command(
        "stage",
        "run one stage again, finished or not",
        _make_job_handler(cycle.run_stage, "name"),
    )
    stage_parser.add_argument("name", choices=cycle.STAGES)

    add_command(
        "walk-forward",
        "refit the models before each test month",
        _make_job_handler(backtests.run_walk_forward),
    )
    add_command(
        "stock-impact",
        "replay the test months, buying what each model forecast",
        _make_job_handler(backtests.run_stock_impact),
    )
    add_command(
        "balanced-selection",
        "choose models by accuracy, bias and stock",
        _make_job_handler(backtests.run_balanced_selection),
    )
    add_command(
        "seasonal-backtest",
        "test the models that follow a yearly pattern",
        _make_job_handler(backtests.run_seasonal_backtest),
    )

    sync_parser = add_command(
        "database-replenishment",
        "advise from database to database",
        _make_job_handler(_sync_database, "connections", "table"),
    )
    sync_parser.add_argument(
        "--connections",
        required=True,
        type=Path,
        help="TOML file with [source] and [target]",
    )
    sync_parser.add_argument(
        "--table", default=PUBLISHED_TABLE, help="the buyers' table in the target"
    )

    forecasts_parser = add_command(
        "forecasts",
        "show stored hold-out forecasts",
        _make_job_handler(_show_forecasts, "items", "models"),
    )
    forecasts_parser.add_argument("--items", nargs="+", required=True)
    forecasts_parser.add_argument("--models", nargs="+", default=[])

    query_parser = add_command(
        "query",
        "store the result of a ready-made query",
        _make_job_handler(_save_query_result, "name"),
    )
    query_parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )


def _add_export_commands(
    add_command: Callable[[str, str, Handler], ArgumentParser],
) -> None:
    add_command(
        "item-master",
        "export the item master",
        _make_job_handler(exports.export_item_master),
    )
    add_command(
        "demand-matrix",
        "export demand with one column per month",
        _make_job_handler(exports.export_demand_matrix),
    )
    add_command(
        "demand-profiles",
        "store growth and seasonal peak per item",
        _make_job_handler(exports.export_demand_profiles),
    )
    add_command(
        "lifecycles",
        "export every article's life cycle",
        _make_job_handler(exports.export_lifecycles),
    )
    add_command(
        "brand-sheet",
        "store the brands' coverage targets and the repeated brands",
        _make_job_handler(review_brand_sheet),
    )
    add_command(
        "lifecycle-template",
        "write an empty life-cycle sheet",
        _make_job_handler(_write_template),
    )

    listing_parser = add_command(
        "warehouse-listing",
        "export a brand's stock",
        _make_job_handler(exports.export_warehouse_listing, "brand"),
    )
    listing_parser.add_argument(
        "--brand", required=True, help="part of the brand's name"
    )

    preview_parser = add_command(
        "brand-preview",
        "export the first ten items per brand",
        _make_job_handler(exports.export_brand_preview, "brand"),
    )
    preview_parser.add_argument("--brand", help="exact name of a single brand")

    invoices_parser = add_command(
        "seller-invoices",
        "export a seller's invoices",
        _make_job_handler(exports.export_seller_invoices, "seller", "since"),
    )
    invoices_parser.add_argument(
        "--seller", required=True, help="part of the seller's name"
    )
    invoices_parser.add_argument("--since", required=True, type=date.fromisoformat)


def _add_incremental_commands(
    add_command: Callable[[str, str, Handler], ArgumentParser],
) -> None:
    add_command(
        "load-visits",
        "append new visit forms to the log",
        _make_job_handler(_load_visits),
    )

    refresh_parser = add_command(
        "refresh-demand",
        "add new documents and take back cancelled ones",
        _make_job_handler(_refresh_demand, "entered_through"),
    )
    refresh_parser.add_argument(
        "--entered-through", type=date.fromisoformat, help="last closed day of entry"
    )
    add_command(
        "review-lines",
        "correct the refreshed demand where lines came late or changed",
        _make_job_handler(_review_lines),
    )

    stream_parser = add_command(
        "stream",
        "keep a table current as input files arrive",
        _make_job_handler(_run_stream, "name", "interval"),
    )
    stream_parser.add_argument(
        "name", choices=["visits", "monthly_demand", "lead_times", "reorder_alerts"]
    )
    stream_parser.add_argument(
        "--interval",
        help="such as '1 minute'; without it, work off what has arrived and end",
    )


def _show_forecasts(
    planning: Planning, store: SnapshotStore, items: list[str], models: list[str]
) -> None:
    forecasts = load_forecasts(store, planning.calendar.run_date, items, models)
    forecasts.show(forecasts.count(), truncate=False)


def _sync_database(
    planning: Planning, store: SnapshotStore, connections: Path, table: str
) -> None:
    config = tomllib.loads(connections.read_text(encoding="utf-8"))
    source, target = (
        Database(store.spark, config.get(name, {})) for name in ("source", "target")
    )
    run_database_replenishment(
        source, target, planning, store, table, config.get("queries")
    )


def _save_query_result(planning: Planning, store: SnapshotStore, name: str) -> None:
    result = all_queries()[name](store.spark, planning.erp.location, planning.settings)
    store.save(f"queries/{name}", planning.calendar.run_date, result=result)


def _write_template(planning: Planning, store: SnapshotStore) -> None:
    exports.write_lifecycle_template(planning.erp, store.location)


def _load_visits(planning: Planning, store: SnapshotStore) -> None:
    VisitLog(store.spark, f"{store.location}/visits").append(
        planning.erp.table("visit_forms")
    )


def _refresh_demand(
    planning: Planning, store: SnapshotStore, entered_through: date | None
) -> None:
    refresh_demand(planning, _get_demand_table(store), entered_through)


def _review_lines(planning: Planning, store: SnapshotStore) -> None:
    logger.info(
        "Corrected %d items of documents",
        review_lines(planning.lines, _get_demand_table(store)),
    )


def _get_demand_table(store: SnapshotStore) -> DemandTable:
    return DemandTable(store.spark, f"{store.location}/refreshed_demand")


def _run_stream(
    planning: Planning, store: SnapshotStore, name: str, interval: str | None
) -> None:
    spark = store.spark
    output_path = f"{store.location}/{name}"
    options = StreamOptions(f"{store.location}/stream_progress/{name}", interval)
    if name == "visits":
        query = start_visit_log(
            planning.erp.stream("visit_forms"), VisitLog(spark, output_path), options
        )
    else:
        start_query, sink_cls = {
            "monthly_demand": (start_monthly_demand, DemandLog),
            "lead_times": (start_lead_times, DeliveryLog),
            "reorder_alerts": (start_reorder_alerts, AlertLog),
        }[name]
        query = start_query(
            planning.erp.stream("erp_lines"),
            planning,
            sink_cls(spark, output_path),
            options,
        )
    query.awaitTermination()
