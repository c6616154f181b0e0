"""Load, check and report on a warehouse of case notifications."""

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casemart.analytics.linkage import link_cases
from casemart.analytics.risk import MODEL_TABLE, RiskModel, build_case_features
from casemart.analytics.spelling import spelling_groups
from casemart.catalog import discover_queries
from casemart.errors import CasemartError, ReconciliationError
from casemart.functions.dates import DATE_LAYOUTS, DateLayout
from casemart.functions.text import first_number
from casemart.model import FACT_TABLE, RegionTransfer
from casemart.plans import load, upkeep
from casemart.plans.corrections import merge_corrections
from casemart.plans.derived import refresh_derived
from casemart.plans.export import export_flat
from casemart.plans.summary import build_summary, merge_batch
from casemart.plans.warehouse import Warehouse
from casemart.quality import keys, locations, profile
from casemart.reports import breakdowns, standard, trends
from casemart.reports.dashboard import dashboard, standard_report
from casemart.reports.mart import build_mart, read_mart
from casemart.reports.views import WHOLE_STATE, RawView, StarView
from casemart.session import session_builder
from casemart.sources.deliveries import Deliveries
from casemart.sources.extract import read_extract, read_ordered_extract
from casemart.staging.rules import LoadRules
from casemart.storage.filesystem import StoragePath
from casemart.storage.store import Batch
from casemart.streaming.announcements import announce_new_locations
from casemart.streaming.figures import track_kpis, track_months
from casemart.streaming.ingest import start_delivery_ingestion
from casemart.streaming.load import load_stream
from casemart.streaming.runner import read_extract_stream

REPORTS = {
    "dashboard": dashboard,
    "standard": standard_report,
    "kpis": standard.kpi_summary,
    "shape": standard.table_shape,
    "missing": standard.missing_profile,
    "months": standard.monthly_notifications,
    "pyramid": standard.death_pyramid,
    "comorbidities": standard.comorbidity_counts,
    "outcomes": lambda view: standard.pivot_crosstab(
        standard.top_municipality_outcomes(view)
    ),
    "race": lambda view: standard.pivot_crosstab(standard.race_by_sex(view)),
    "rapid-tests": lambda view: standard.pivot_crosstab(
        standard.rapid_test_results(view)
    ),
    "hospital": standard.hospitalisation_rate,
    "workers": standard.health_worker_share,
}
ANALYSES = {
    "curve": trends.epidemic_curve,
    "backlog": trends.case_backlog,
    "delays": trends.delay_percentiles,
    "positivity": trends.weekly_positivity,
    "rollup": breakdowns.region_rollup,
    "restated": breakdowns.restated_regions,
    "neighbourhoods": breakdowns.leading_neighbourhoods,
    "comorbidity-risk": breakdowns.comorbidity_risk,
}
WAREHOUSE_CHECKS = {
    "primary-keys": keys.check_primary_keys,
    "foreign-keys": keys.check_foreign_keys,
    "member-usage": keys.member_usage,
    "location-history": lambda star: locations.find_history_violations(star.locations),
    "location-validity": locations.facts_outside_validity,
}
EXTRACT_CHECKS = {
    "columns": profile.profile_columns,
    "values": profile.frequencies,
    "repeats": profile.repeated_records,
    "dates": profile.broken_date_rules,
    "ages": profile.ages_outside_band,
    "accents": profile.values_differing_in_accents,
    "spellings": spelling_groups,
    "same-cases": link_cases,
}
DELIVERY_CHECKS = {
    "headers": Deliveries.check_headers,
    "lines": Deliveries.faulty_lines,
}
DERIVED_TABLES = {"mart": build_mart, "summary": build_summary, "flat": export_flat}


def _init(spark: SparkSession, args: Namespace) -> None:
    """Create the tables, default rows and calendar that the warehouse lacks."""
    warehouse = Warehouse(spark, args.warehouse)
    upkeep.initialize(warehouse)
    if args.calendar_until:
        upkeep.extend_calendar(warehouse, args.calendar_until)


def _load(spark: SparkSession, args: Namespace) -> str:
    """Load an extract, Parquet or text: in place of all facts, or appended as a named batch."""
    warehouse = Warehouse(spark, args.warehouse)
    regions = _read_regions(spark, args)
    strict = not args.quarantine
    result = load.load_extract(
        warehouse, args.input, regions, args.batch, _rules(args), strict, args.in_parts
    )
    return str(result or "already loaded")


def _correct(spark: SparkSession, args: Namespace) -> str:
    """Merge a named batch of later entries, updating the facts of known cases and adding the others."""
    warehouse = Warehouse(spark, args.warehouse)
    entries = read_ordered_extract(spark, args.input)
    result = merge_corrections(
        warehouse, entries, args.batch, _read_regions(spark, args), _rules(args)
    )
    return str(result or "already merged")


def _load_files(spark: SparkSession, args: Namespace) -> str:
    """Load a folder of delivered text files of differing layouts, setting aside those that do not fit."""
    warehouse = Warehouse(spark, args.warehouse)
    result = load.load_deliveries(
        warehouse,
        args.input,
        _read_regions(spark, args),
        args.batch,
        rules=_rules(args),
    )
    if result is None:
        return "already loaded"
    set_aside = (load.REJECTED_FILES_TABLE, load.QUARANTINE_TABLE)
    return "\n".join(
        [
            str(result),
            *(
                f"rows in {table}: {warehouse.read(table).count()}"
                for table in set_aside
            ),
        ]
    )


def _watch(spark: SparkSession, args: Namespace) -> str | None:
    """Keep tables current from a landing folder of Parquet, or of text for `ingest`. Only `load` takes load rules."""
    StoragePath(spark, args.input).require("landing folder")
    warehouse = Warehouse(spark, args.warehouse)
    regions = _read_regions(spark, args)
    rows = read_extract_stream(spark, args.input)
    jobs = {
        "load": lambda: load_stream(warehouse, rows, regions, args.every, _rules(args)),
        "ingest": lambda: start_delivery_ingestion(
            warehouse, args.input, every=args.every
        ),
        "kpis": lambda: track_kpis(warehouse, rows, args.every),
        "months": lambda: track_months(warehouse, rows, regions, args.every),
        "locations": lambda: announce_new_locations(
            warehouse, rows, warehouse.star().locations, regions, args.every
        ),
    }
    jobs[args.name]().awaitTermination()
    return (
        _audit(spark, args)
        if args.name == "load" and FACT_TABLE in warehouse.latest()
        else None
    )


def _audit(spark: SparkSession, args: Namespace) -> str:
    """Compare the whole fact table with the control totals of everything loaded."""
    result = load.audit(Warehouse(spark, args.warehouse))
    if not result.ok:
        raise ReconciliationError(f"The facts are {result}")
    return str(result)


def _history(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the warehouse's versions, with the batch and control totals of each load."""
    return load.history(Warehouse(spark, args.warehouse))


def _repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Mend inconsistent location histories, and show the rows that changed."""
    return upkeep.repair_locations(Warehouse(spark, args.warehouse)).filter("changed")


def _backfill(spark: SparkSession, args: Namespace) -> str:
    """Add inferred dimension rows for the fact keys that match nothing, so that reports count those facts."""
    added = upkeep.backfill_orphans(Warehouse(spark, args.warehouse))
    return (
        "\n".join(f"rows added to {table}: {n}" for table, n in sorted(added.items()))
        or "no orphans"
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a table that many small batches have appended to as one set of well-sized files."""
    Warehouse(spark, args.warehouse).compact(args.table)


def _unused(spark: SparkSession, args: Namespace) -> str:
    """List the folders that the latest versions do not need. They are safe to remove while no job is writing."""
    return "\n".join(Warehouse(spark, args.warehouse).unused_folders(args.keep))


def _build(spark: SparkSession, args: Namespace) -> None:
    """Store a derived table in the warehouse: the dashboard mart, the monthly summary or the flat export."""
    DERIVED_TABLES[args.name](Warehouse(spark, args.warehouse))


def _refresh_derived(spark: SparkSession, args: Namespace) -> str:
    """Build anew those derived tables that are behind the facts."""
    return f"refreshed: {', '.join(refresh_derived(Warehouse(spark, args.warehouse))) or 'nothing'}"


def _merge_summary(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add a named batch to the stored monthly summary, once, and show the rows that the latest batch changed."""
    warehouse = Warehouse(spark, args.warehouse)
    extract = read_extract(spark, args.input)
    return merge_batch(warehouse, extract, args.batch, _rules(args)).filter(
        "action != 'kept'"
    )


def _risk(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the risk-of-death model on an extract and store it, or score an extract with the stored model."""
    warehouse = Warehouse(spark, args.warehouse)
    features = build_case_features(read_ordered_extract(spark, args.input))
    if args.name == "score":
        return RiskModel.load(warehouse).score(features)
    RiskModel.fit(features).save(warehouse)
    return warehouse.read(MODEL_TABLE)


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer a standard question from the warehouse or, with --raw, straight from an extract."""
    municipalities = args.municipality or WHOLE_STATE
    if args.raw:
        return REPORTS[args.name](
            RawView(read_extract(spark, args.source), municipalities)
        )
    return REPORTS[args.name](
        StarView(Warehouse(spark, args.source).star(), municipalities)
    )


def _mart(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show one municipality's dashboard from the stored mart, without reading any facts."""
    return read_mart(
        Warehouse(spark, args.warehouse), args.municipality, args.allow_stale
    )


def _analyse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Follow the epidemic over time or break it down by place, from the warehouse."""
    return ANALYSES[args.name](Warehouse(spark, args.warehouse).star())


def _check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a data-quality check on a warehouse, an extract or a folder of delivered files."""
    if args.name in WAREHOUSE_CHECKS:
        return WAREHOUSE_CHECKS[args.name](Warehouse(spark, args.source).star())
    if args.name in EXTRACT_CHECKS:
        return EXTRACT_CHECKS[args.name](read_ordered_extract(spark, args.source))
    return DELIVERY_CHECKS[args.name](Deliveries.read(spark, args.source))


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a read-only query on the warehouse, binding each ? to a value."""
    return Warehouse(spark, args.warehouse).sql(args.statement, args.values)


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a data folder."""
    return discover_queries()[args.name](spark, args.folder)


def _read_regions(spark: SparkSession, args: Namespace) -> DataFrame | None:
    if args.regions is None:
        return None
    StoragePath(spark, args.regions).require("table of regions")
    return spark.read.parquet(args.regions)


def _rules(args: Namespace) -> LoadRules:
    return LoadRules(
        tuple(args.date_layout or DATE_LAYOUTS),
        tuple(args.transfer or ()),
        args.keep_identities,
    )


def _transfer(text: str) -> RegionTransfer:
    municipality, region, cutover = (part.strip().upper() for part in text.split(","))
    return RegionTransfer(municipality, date.fromisoformat(cutover), region)


def _sort_for_display(result: DataFrame) -> DataFrame:
    """Sorted by the first column, then by rank or as a dashboard's axes are, then by the other columns in turn."""
    first, *others = result.columns
    if "position" in others:
        return result.orderBy(first, "position", *others)
    if "panel" in result.columns:
        return result.orderBy(first, "panel", first_number("row_label"), *others)
    # The columns of a matrix are labels, which need not make valid or distinct names.
    neutral = [f"column_{i}" for i in range(len(result.columns))]
    return result.toDF(*neutral).orderBy(*neutral).toDF(*result.columns)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="casemart", description=__doc__)
    parser.set_defaults(transfer=None, keep_identities=False)
    commands = parser.add_subparsers(required=True, metavar="command")
    shared = {
        "input": {"help": "file or folder to read"},
        "warehouse": {"help": "the warehouse's folder"},
        "source": {"help": "the warehouse, extract or folder to read"},
        "--regions": {
            "help": "Parquet table of municipio and regional_saude (default: the built-in list)"
        },
        "--batch": {
            "type": Batch,
            "help": "append under this name; a name that is already loaded adds nothing",
        },
        "--date-layout": {
            "type": DateLayout.of,
            "action": "append",
            "help": "such as d.M.yyyy; repeat it to try several in order, in place of the default layouts",
        },
        "--transfer": {
            "type": _transfer,
            "action": "append",
            "metavar": "MUNICIPALITY,REGION,YYYY-MM-DD",
            "help": "move a municipality to a region from that day on; the warehouse remembers it",
        },
        "--keep-identities": {
            "action": "store_true",
            "help": "store what `correct` needs to find the fact of a case",
        },
        "--output": {
            "help": "write the whole result to this new Parquet folder instead of showing it"
        },
        "--rows": {
            "type": int,
            "default": 1000,
            "help": "how many rows to show (default: %(default)s)",
        },
    }

    def command(
        handler: Callable, *arguments: str, names: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        name = handler.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        if names:
            subparser.add_argument(
                "name", choices=list(names), metavar="name", help="one of: %(choices)s"
            )
        for argument in arguments:
            subparser.add_argument(argument, **shared[argument])
        return subparser

    shown = ("--output", "--rows")
    loaded = ("input", "warehouse", "--regions", "--date-layout", "--transfer")
    command(_init, "warehouse").add_argument(
        "--calendar-until",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="extend the calendar to this day",
    )
    loader = command(_load, *loaded, "--batch", "--keep-identities")
    loader.add_argument(
        "--quarantine",
        action="store_true",
        help="set damaged text records aside instead of stopping",
    )
    loader.add_argument(
        "--in-parts",
        action="store_true",
        help="the files are parts of one text with one header",
    )
    command(_load_files, *loaded, "--batch", "--keep-identities")
    command(_correct, *loaded).add_argument("batch", type=Batch)
    watch = command(
        _watch, *loaded, names=("load", "ingest", "kpis", "months", "locations")
    )
    watch.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '5 minutes', say",
    )
    command(_audit, "warehouse")
    command(_history, "warehouse", *shown)
    command(_repair, "warehouse", *shown)
    command(_backfill, "warehouse")
    command(_compact, "warehouse").add_argument("table")
    command(_unused, "warehouse").add_argument(
        "--keep", type=int, default=1, help="versions to keep readable"
    )
    command(_build, "warehouse", names=DERIVED_TABLES)
    command(_refresh_derived, "warehouse")
    command(_merge_summary, "input", "warehouse", "--date-layout", *shown).add_argument(
        "batch", type=Batch
    )
    command(_risk, "input", "warehouse", *shown, names=("train", "score"))
    report = command(_report, "source", *shown, names=REPORTS)
    report.add_argument(
        "--raw",
        action="store_true",
        help="the source is an uncleaned extract, Parquet or text",
    )
    report.add_argument(
        "--municipality",
        action="append",
        help="may be repeated (default: the whole state)",
    )
    mart = command(_mart, "warehouse", *shown)
    mart.add_argument("municipality")
    mart.add_argument(
        "--allow-stale",
        action="store_true",
        help="warn instead of stopping if it is behind the facts",
    )
    command(_analyse, "warehouse", *shown, names=ANALYSES)
    command(
        _check,
        "source",
        *shown,
        names=[*WAREHOUSE_CHECKS, *EXTRACT_CHECKS, *DELIVERY_CHECKS],
    )
    sql = command(_sql, "warehouse", *shown)
    sql.add_argument("statement")
    sql.add_argument("values", nargs="*")
    command(_run, *shown, names=sorted(discover_queries())).add_argument("folder")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns the exit status: 1 if the job stopped with a message for its operator."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("casemart").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    try:
        result = args.handler(spark, args)
    except CasemartError as error:
        print(f"casemart: {error}", file=sys.stderr)
        return 1
    if isinstance(result, str):
        print(result)
    elif result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        (result if args.handler is _sql else _sort_for_display(result)).show(
            args.rows, truncate=False
        )
    return 0
