"""Command-line interface. Master, memory and checkpoint directory come from the standard Spark configuration."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadtoll.analyses.gold import fetch_accidents
from roadtoll.plans import marts
from roadtoll.plans.colocation import SILVER_VERSION, colocate
from roadtoll.plans.constraints import load_with_constraints, get_row_statuses
from roadtoll.plans.corrections import redeliveries
from roadtoll.plans.gold import (
    build_gold,
    backfill_commune_groupings,
    reload_year_partitions,
)
from roadtoll.plans.ingest import discover_fields, ingest, land, read_loaded_after
from roadtoll.plans.medallion import (
    Warehouse,
    run_corrections,
    run_maintenance,
    run_medallion,
    run_nightly,
)
from roadtoll.plans.reports import audit_foreign_keys, publish_headlines
from roadtoll.plans.silver import (
    WATERMARK,
    load_increment,
    refresh_silver,
    row_accounts,
)
from roadtoll.quality.indicators import QUALITY_KPIS
from roadtoll.queries import catalogue
from roadtoll.schemas import API_PAGES, BRONZE, CSV_LINES
from roadtoll.session import session_builder
from roadtoll.sources import deliveries
from roadtoll.sources.inputs import Inputs, Silver
from roadtoll.sources.layer import Layer
from roadtoll.sources.quoted_lines import join_quoted_lines
from roadtoll.sources.scratch import materialize
from roadtoll.tables.facts import AccidentDimensions
from roadtoll.tables.layout import AccidentFilter


def _read_multiline_csv(spark: SparkSession, path: str) -> deliveries.IngestBatch:
    records_df = join_quoted_lines(materialize(deliveries.read_lines(spark, path)))
    return deliveries.csv_lines(materialize(CSV_LINES.conform(records_df)))


DELIVERY_READERS = {
    "parquet": deliveries.parquet_export,
    "csv": lambda spark, path: deliveries.csv_lines(deliveries.read_lines(spark, path)),
    "multiline-csv": _read_multiline_csv,
    "api": lambda spark, path: deliveries.api_pages(
        API_PAGES.conform(spark.read.parquet(path))
    ),
}


def _show_report(report_df: DataFrame) -> None:
    report_df.show(50, truncate=False)


def _open(spark: SparkSession, args: argparse.Namespace) -> tuple[Inputs, Warehouse]:
    inputs = Inputs(spark, args.source, verify=True)
    return inputs, Warehouse.open(inputs, args.target or args.source)


def _land_delivery(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a batch to Bronze. Each path is ingested only once."""
    _, warehouse = _open(spark, args)
    print(
        land(
            DELIVERY_READERS[args.format](spark, args.delivery),
            args.delivery,
            warehouse.bronze,
        ),
        "rows landed",
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest the source export into Bronze and reload the dimensions derived from Bronze."""
    _show_report(ingest(spark, args.source, args.target or args.source))


def _load_silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load Silver from Bronze."""
    inputs, warehouse = _open(spark, args)
    if args.incremental:
        new_rows_df = read_loaded_after(
            warehouse.bronze.snapshot(),
            warehouse.silver.snapshot().notes.get(WATERMARK),
        )
        print(
            load_increment(new_rows_df, inputs.codebook, warehouse.silver),
            "accidents inserted",
        )
    else:
        _show_report(
            refresh_silver(
                warehouse.bronze.read(BRONZE), inputs.codebook, warehouse.silver
            )
        )
        _show_report(row_accounts(warehouse.silver.snapshot()))


def _resolve_silver(inputs: Inputs, warehouse: Warehouse) -> Silver:
    silver_snapshot = warehouse.silver.snapshot()
    return Silver(silver_snapshot.read) if silver_snapshot.version else inputs.silver


def _build_gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build Gold from the target's Silver layer, falling back to the source's if there is none."""
    inputs, warehouse = _open(spark, args)
    silver = _resolve_silver(inputs, warehouse)
    if args.year:
        dimensions = AccidentDimensions.stored(warehouse.gold.snapshot())
        print(
            reload_year_partitions(silver, dimensions, args.year, warehouse.gold),
            "accidents reloaded",
        )
    else:
        _show_report(
            build_gold(silver, inputs, warehouse.gold, warehouse.bronze.read(BRONZE))
        )
    if args.unions:
        backfill_commune_groupings(warehouse.bronze.read(BRONZE), warehouse.gold)


def _refresh_marts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the marts from Gold."""
    _, warehouse = _open(spark, args)
    statuses = marts.refresh_marts(
        marts.mart_builders_from_gold(warehouse.gold.snapshot()), warehouse.marts
    )
    _show_report(marts.status_report(spark, statuses))
    marts.raise_on_failure(statuses)


def _run_pipeline(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring Silver, Gold and the marts up to date, resuming any interrupted run."""
    _show_report(
        run_medallion(spark, args.source, args.target or args.source).marts.read(
            QUALITY_KPIS
        )
    )


def _run_nightly_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest a batch and load it incrementally into Silver, Gold and the marts, preserving existing keys."""
    batch = DELIVERY_READERS[args.format](spark, args.delivery)
    _show_report(
        run_nightly(
            batch, args.delivery, args.source, args.target or args.source
        ).marts.read(QUALITY_KPIS)
    )


def _apply_corrections(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace accidents with their latest redelivered version, or delete them, in Silver, Gold and the marts."""
    _, warehouse = _open(spark, args)
    corrections_df = (
        redeliveries(warehouse.silver.snapshot())
        if args.redeliveries
        else BRONZE.empty(spark)
    )
    deletes_df = (
        spark.read.text(args.withdraw).toDF("num_acc")
        if args.withdraw
        else BRONZE.empty(spark)
    )
    _show_report(
        run_corrections(
            corrections_df, deletes_df, args.source, args.target or args.source
        ).marts.read(QUALITY_KPIS)
    )


def _fetch_accidents(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch accidents from Gold by commune, date range or accident number, with location, vehicles and persons."""
    _, warehouse = _open(spark, args)
    _write_or_show(
        fetch_accidents(
            warehouse.gold.snapshot(),
            AccidentFilter(args.commune, args.period, args.number),
        ),
        args.output,
    )


def _enforce_constraints(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the source's Silver layer to `constrained`, quarantining constraint violations and orphan rows."""
    constrained = load_with_constraints(
        spark, args.source, f"{args.target or args.source}/constrained"
    )
    _show_report(
        get_row_statuses(constrained)
        .groupBy("table_name", "status")
        .count()
        .orderBy("table_name", "status")
    )


def _bucket_silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy Silver to `colocated`, bucketed by accident for shuffle-free joins. Later runs keep the copy in sync."""
    inputs, warehouse = _open(spark, args)
    metadata = {SILVER_VERSION: warehouse.silver.snapshot().version}
    colocate(
        _resolve_silver(inputs, warehouse),
        warehouse.colocated,
        args.buckets,
        **metadata,
    )


def _compact_gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small loads in the Gold fact tables to restore data skipping by commune, date or accident number."""
    _, warehouse = _open(spark, args)
    _show_report(run_maintenance(warehouse))


def _discover_api_fields(spark: SparkSession, args: argparse.Namespace) -> None:
    """Flatten saved API pages into `api_fields` and show the undeclared fields that ingestion would drop."""
    pages_df = API_PAGES.conform(spark.read.parquet(args.delivery))
    _show_report(
        discover_fields(
            pages_df, Layer(spark, f"{args.target or args.source}/api_fields")
        ).filter("NOT is_declared")
    )


def _publish_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Audit the foreign keys in Gold and publish its summary report."""
    inputs, warehouse = _open(spark, args)
    gold = warehouse.gold.snapshot()
    reports = Layer(spark, f"{args.target or args.source}/gold_reports")
    audit_foreign_keys(gold, reports)
    _show_report(publish_headlines(gold, inputs.codebook, reports))


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query and show the first rows or write the full result."""
    _write_or_show(catalogue()[args.name](spark, args.source), args.output)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL statement on the warehouse tables and show the first rows or write the full result."""
    _, warehouse = _open(spark, args)
    warehouse.create_views()
    _write_or_show(spark.sql(args.statement), args.output)


def _write_or_show(result_df: DataFrame, output_path: str | None) -> None:
    if output_path:
        result_df.write.parquet(output_path)
    else:
        _show_report(result_df)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="roadtoll", description="Road-accident records on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(
        name: str, handler: Callable, *, has_target: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        subparser.add_argument(
            "--source", required=True, help="the folder of input tables"
        )
        if has_target:
            subparser.add_argument(
                "--target", help="the folder of the layers; by default the source"
            )
        return subparser

    query_parser = add_command("query", _run_query, has_target=False)
    query_parser.add_argument("name", choices=catalogue(), metavar="name")
    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("statement")
    fetch_parser = add_command("fetch", _fetch_accidents)
    fetch_parser.add_argument("--commune", help="a commune's code")
    fetch_parser.add_argument(
        "--period", type=date.fromisoformat, nargs=2, metavar=("FIRST", "LAST")
    )
    fetch_parser.add_argument("--number", nargs="+", help="accident numbers")
    for subparser in (query_parser, sql_parser, fetch_parser):
        subparser.add_argument(
            "--output", help="a new folder for the result, as Parquet"
        )
    for load_parser in (
        add_command("land", _land_delivery),
        add_command("nightly", _run_nightly_load),
    ):
        load_parser.add_argument("format", choices=DELIVERY_READERS)
        load_parser.add_argument("delivery", help="the delivered file or folder")
    add_command("ingest", _ingest)
    add_command("silver", _load_silver).add_argument(
        "--incremental", action="store_true", help="read only new Bronze rows"
    )
    gold_parser = add_command("gold", _build_gold)
    gold_parser.add_argument(
        "--year",
        type=int,
        nargs="+",
        help="reload only these years of the accident fact",
    )
    gold_parser.add_argument(
        "--unions",
        action="store_true",
        help="then fill unions of communes and districts from Bronze",
    )
    correct_parser = add_command("correct", _apply_corrections)
    correct_parser.add_argument(
        "--redeliveries",
        action="store_true",
        help="let later deliveries replace the first",
    )
    correct_parser.add_argument(
        "--withdraw", help="a text file with an accident number on each line"
    )
    add_command("enforce", _enforce_constraints)
    add_command("colocate", _bucket_silver).add_argument(
        "--buckets", type=int, help="by default the shuffle partitions"
    )
    add_command("discover", _discover_api_fields).add_argument(
        "delivery", help="the saved pages"
    )
    add_command("maintain", _compact_gold)
    add_command("report", _publish_report)
    add_command("marts", _refresh_marts)
    add_command("run", _run_pipeline)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalogue().items():
            print(f"{name:32}{inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("roadtoll").setLevel(logging.INFO)
    args.action(
        SparkSession.getActiveSession() or session_builder().getOrCreate(), args
    )
