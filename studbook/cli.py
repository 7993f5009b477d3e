"""The command line: ``python -m studbook <command>``, or the same through ``spark-submit``.

A command exits with status 1 if a table was not built or a check failed.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studbook.jobs import dashboard, releases
from studbook.jobs.build import (
    Build,
    build_warehouse,
    check_warehouse,
    update_warehouse,
)
from studbook.jobs.ingest import ingest_responses
from studbook.jobs.landing import merge_landing
from studbook.jobs.views import register_views
from studbook.plans import marts
from studbook.plans.fetching import MIN_RECORDS
from studbook.queries.registry import QUERIES
from studbook.session import session_builder
from studbook.sources import inputs
from studbook.sources.raw_folder import RawFolder, SnapshotFiles, UnshardedFolders
from studbook.sources.warehouse import (
    DEFAULT_TARGET,
    LAYER_OF,
    NotBuiltError,
    Warehouse,
)
from studbook.streaming import files, records, responses

Arguments = argparse.Namespace

RECORD_STREAMS = {
    "breed-dimension": records.start_breed_dimension,
    "weight-distribution": records.start_weight_distribution,
    "quality-counters": records.start_quality_counters,
}

OPTIONS = {
    "--raw": {
        "required": True,
        "help": "the folder of shard=S/run_date=D/breeds.json files",
    },
    "--responses": {"required": True, "help": "the fetcher's log, as Parquet"},
    "--warehouse": {"required": True, "help": "the folder that holds the targets"},
    "--target": {
        "default": DEFAULT_TARGET,
        "help": "the target to use (default: %(default)s)",
    },
    "--min-records": {
        "type": int,
        "default": MIN_RECORDS,
        "help": "the smallest payload to store",
    },
    "--as-of": {
        "required": True,
        "type": date.fromisoformat,
        "help": "a date, as yyyy-mm-dd",
    },
    "--incremental": {
        "action": "store_true",
        "help": "load only new and rewritten files",
    },
    "--output": {"help": "a new folder to write the whole result to, as Parquet"},
    "--rows": {
        "type": int,
        "default": 40,
        "help": "how many rows to print (default: %(default)s)",
    },
}


def ingest(spark: SparkSession, args: Arguments) -> bool:
    """Store the accepted payloads of fetched responses in the raw folder."""
    warehouse = _warehouse(spark, args)
    raw = RawFolder(spark, args.raw)
    stored = ingest_responses(
        _read_responses(spark, args), raw, warehouse, args.min_records
    )
    _show(
        warehouse.read("response_verdicts")
        .groupBy("verdict")
        .count()
        .orderBy("verdict"),
        args,
    )
    _show(stored.groupBy("outcome").count().orderBy("outcome"), args)
    return True


def build(spark: SparkSession, args: Arguments) -> bool:
    """Rebuild and check landing, staging and marts from the raw folder."""
    warehouse = _warehouse(spark, args)
    raw = _get_snapshot_source(spark, args)
    if args.incremental:
        return _report_build_result(update_warehouse(raw, warehouse), warehouse, args)
    return _report_build_result(
        build_warehouse(raw.read(), warehouse, raw.layout), warehouse, args
    )


def refresh(spark: SparkSession, args: Arguments) -> bool:
    """Ingest, then build: the daily job."""
    warehouse = _warehouse(spark, args)
    raw = RawFolder(spark, args.raw)
    fetched = _read_responses(spark, args)
    result = releases.daily_refresh(
        fetched, raw, warehouse, args.min_records, args.incremental
    )
    print(f"Snapshot files added or changed: {result.changed_files}")
    return _report_build_result(result.build, warehouse, args)


def check(spark: SparkSession, args: Arguments) -> bool:
    """Run all data checks on a target that is already built."""
    report = check_warehouse(_warehouse(spark, args))
    _show(report.orderBy("status", "table_name", "check_name", "column_name"), args)
    return report.filter(F.col("status") == "fail").isEmpty()


def deploy(spark: SparkSession, args: Arguments) -> bool:
    """Build dev, build prod if dev passes, and compare the two."""
    report = releases.deploy(
        RawFolder(spark, args.raw).read(), Warehouse(spark, args.warehouse)
    )
    _show(report, args)
    return report.filter(~F.col("differing_rows").eqNullSafe(0)).isEmpty()


def merge(spark: SparkSession, args: Arguments) -> bool:
    """Merge new and rewritten raw files into the landing table."""
    result = merge_landing(_get_snapshot_source(spark, args), _warehouse(spark, args))
    print(f"Files merged: {result.merged.count()}; broken: {result.n_broken}")
    return not result.n_broken


def past(spark: SparkSession, args: Arguments) -> bool:
    """Rebuild the life-span ranking of a past date into a target of its own."""
    raw = RawFolder(spark, args.raw)
    warehouse = Warehouse(spark, args.warehouse)
    ranking = releases.rebuild_ranking_as_of(
        raw.read(), warehouse, args.as_of.isoformat()
    )
    _show(dashboard.in_display_order("longest_lived_ranking", ranking), args)
    return True


def report(spark: SparkSession, args: Arguments) -> bool:
    """Print the dashboard's figures from a target's marts."""
    warehouse = _warehouse(spark, args)
    sections = {
        "Headline": dashboard.headline(warehouse),
        "Weight classes": warehouse.read("weight_distribution").orderBy("weight_rank"),
        "Life span on height": marts.height_lifespan_trend(
            warehouse.read("height_lifespan_pairs")
        ),
        "Longest lived": marts.joint_longest_lived(
            warehouse.read("longest_lived_ranking")
        ),
    }
    for title, rows in sections.items():
        print(title)
        _show(rows, args)
    return True


def sql(spark: SparkSession, args: Arguments) -> bool:
    """Run Spark SQL over a target's published tables."""
    register_views(_warehouse(spark, args))
    _write_or_show(spark.sql(args.statement), args)
    return True


def query(spark: SparkSession, args: Arguments) -> bool:
    """Run a named query over a data folder, or over a target's landing table and raw folder."""
    function, options = QUERIES[args.name], {}
    if args.warehouse and "warehouse" in inspect.signature(function).parameters:
        options["warehouse"] = _warehouse(spark, args)
    _write_or_show(
        function(spark, args.data or _read_live_inputs(spark, args), **options), args
    )
    return True


def stream(spark: SparkSession, args: Arguments) -> bool:
    """Run a stream over a folder: of raw files for staging, else of Parquet files."""
    warehouse = _warehouse(spark, args)
    if args.name == "staging":
        arriving = RawFolder(spark, args.source).stream(
            maxBytesPerTrigger=inputs.MAX_BATCH_BYTES
        )
        running = files.start_staging(arriving, warehouse, args.every)
    elif args.name in RECORD_STREAMS:
        arriving = inputs.BREED_RECORDS.stream_path(spark, args.source)
        running = RECORD_STREAMS[args.name](arriving, warehouse, args.every)
    else:
        arriving = inputs.API_RESPONSES.stream_path(spark, args.source)
        if args.name == "ingest":
            raw = RawFolder(spark, args.raw or warehouse.path("raw"))
            running = responses.start_ingest(
                arriving, raw, warehouse, args.every, args.min_records
            )
        else:
            running = responses.start_fetch_health(arriving, warehouse, args.every)
    running.awaitTermination()
    if args.name == "staging":
        print(f"Broken files so far: {files.corrupt_files(warehouse).count()}")
    return True


def unused(spark: SparkSession, args: Arguments) -> bool:
    """List the folders of a target that no published table uses any more."""
    warehouse = _warehouse(spark, args)
    for name in LAYER_OF:
        for folder in warehouse.table(name).unused_folders():
            print(folder)
    return True


def _warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.target)


def _get_snapshot_source(spark: SparkSession, args: Arguments) -> SnapshotFiles:
    return (
        UnshardedFolders(spark, args.unsharded)
        if args.unsharded
        else RawFolder(spark, args.raw)
    )


def _read_responses(spark: SparkSession, args: Arguments) -> DataFrame:
    return inputs.API_RESPONSES.read_path(spark, args.responses)


def _read_live_inputs(spark: SparkSession, args: Arguments) -> dict[str, DataFrame]:
    tables = {}
    if args.warehouse and (
        landing := _warehouse(spark, args).table("load_landing").current()
    ):
        tables["breed_records"] = landing.read()
    if args.raw:
        tables["raw_files"] = RawFolder(spark, args.raw).read()
    if args.responses:
        tables["api_responses"] = _read_responses(spark, args)
    if args.allowed:
        tables["allowed_values"] = inputs.ALLOWED_VALUES.read_path(spark, args.allowed)
    return tables


def _show(rows: DataFrame, args: Arguments) -> None:
    rows.show(args.rows, truncate=60)


def _write_or_show(rows: DataFrame, args: Arguments) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        _show(rows, args)


def _report_build_result(result: Build, warehouse: Warehouse, args: Arguments) -> bool:
    _show(warehouse.read("table_results"), args)
    if result.unbuilt:
        _show(warehouse.read("check_results").filter(F.col("status") == "fail"), args)
    return not result.unbuilt


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="studbook")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run, *options: str, **settings) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__, **settings
        )
        command.set_defaults(run=run)
        for option in (*options, "--rows"):
            command.add_argument(option, **OPTIONS[option])
        return command

    def either_layout(command: argparse.ArgumentParser) -> None:
        layouts = command.add_mutually_exclusive_group(required=True)
        layouts.add_argument("--raw", help=OPTIONS["--raw"]["help"])
        layouts.add_argument(
            "--unsharded", nargs="+", help="folders of raw/run_date=D/breeds.json"
        )

    target = ("--warehouse", "--target")
    add(ingest, "--responses", "--raw", *target, "--min-records")
    either_layout(add(build, *target, "--incremental"))
    add(refresh, "--responses", "--raw", *target, "--min-records", "--incremental")
    add(check, *target)
    add(deploy, "--raw", "--warehouse")
    either_layout(add(merge, *target))
    add(past, "--raw", "--warehouse", "--as-of")
    add(report, *target)
    add(unused, *target)
    add(sql, *target, "--output").add_argument("statement")

    summaries = (
        f"{name}\n    {run.__doc__.splitlines()[0]}" for name, run in QUERIES.items()
    )
    plain = argparse.RawDescriptionHelpFormatter
    named = add(
        query,
        "--target",
        "--output",
        epilog="\n".join(summaries),
        formatter_class=plain,
    )
    named.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    named.add_argument("--data", help="a folder of all four input tables, as Parquet")
    named.add_argument("--allowed", help="the accepted values of fields, as Parquet")
    for option in ("--warehouse", "--raw", "--responses"):
        named.add_argument(option, help=OPTIONS[option]["help"])

    live = add(stream, *target, "--min-records")
    live.add_argument(
        "name", choices=["ingest", "fetch-health", "staging", *RECORD_STREAMS]
    )
    live.add_argument("--source", required=True, help="the folder to watch")
    live.add_argument(
        "--raw", help="where ingest stores payloads (default: raw in the target)"
    )
    live.add_argument(
        "--every", help="keep running, with a batch each interval, e.g. '5 minutes'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("studbook").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    try:
        return 0 if args.run(spark, args) else 1
    except (NotBuiltError, inputs.MissingInputError) as error:
        print(error, file=sys.stderr)
        return 1
