"""Build, test and query a revenue warehouse on Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from revmart.incremental.loads import LOADABLE_TABLES, apply_load
from revmart.incremental.month_close import close_months, month_summary
from revmart.incremental.restatement import restate
from revmart.jobs import available_jobs, required_arguments
from revmart.marts.star import StarSchema
from revmart.plans.export import export_csv, export_marts
from revmart.plans.refresh import refresh_warehouse
from revmart.plans.secured_views import grant, replace_access, revoke
from revmart.quality.suite import run_data_tests
from revmart.reports.access import rls_visibility_matrix
from revmart.semantic.model import DIMENSIONS, METRICS
from revmart.semantic.query import InvalidRequest, query_metrics
from revmart.session import build_session
from revmart.sources.csv_files import find_exports, read_csv
from revmart.sources.raw import ROLE_MAP
from revmart.sources.warehouse import Warehouse
from revmart.streaming.accounts import AccountStateStream
from revmart.streaming.runner import StreamJob, read_deliveries
from revmart.streaming.subscriptions import MrrStream
from revmart.streaming.usage import (
    AttributionStream,
    UsageBillingStream,
    UsageFactStream,
)

STREAMS: dict[str, Callable[[StarSchema, str], StreamJob]] = {
    "usage_facts": UsageFactStream,
    "usage_billing": UsageBillingStream,
    "attribution_alerts": AttributionStream,
    "mrr_by_month": MrrStream,
    "account_state": lambda star, path: AccountStateStream(star.spark, path),
}

_KEYWORDS = {"true": True, "false": False, "null": None}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("revmart").setLevel(logging.INFO)
    try:
        return options.command(options)
    except (InvalidRequest, FileNotFoundError) as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="revmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--csv", metavar="FOLDER", help="export the whole result to a subfolder of this"
    )

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _run_list)

    refresh_cmd = add_command("refresh", _run_refresh, output_parser)
    refresh_cmd.add_argument("csv_dir")
    refresh_cmd.add_argument("warehouse_dir")
    refresh_cmd.add_argument("--role", required=True)

    load_cmd = add_command("load", _run_load, output_parser)
    load_cmd.add_argument("csv_dir")
    load_cmd.add_argument("warehouse_dir")
    load_cmd.add_argument(
        "--number",
        type=int,
        required=True,
        help="rises from load to load; repeat it after a stop",
    )

    close_cmd = add_command("close", _run_close, output_parser)
    close_cmd.add_argument("warehouse_dir")
    close_cmd.add_argument(
        "--since", type=date.fromisoformat, required=True, metavar="DAY"
    )
    close_cmd.add_argument(
        "--number",
        type=int,
        required=True,
        help="the load that the months are marked with",
    )

    restate_cmd = add_command("restate", _run_restate, output_parser)
    restate_cmd.add_argument("rates_csv")
    restate_cmd.add_argument("warehouse_dir")

    roles_cmd = add_command("roles", _run_roles, output_parser)
    roles_cmd.add_argument("role_map_csv")
    roles_cmd.add_argument("warehouse_dir")

    grant_cmd = add_command("grant", _run_grant, output_parser)
    grant_cmd.add_argument("role")
    grant_cmd.add_argument("warehouse_dir")
    grant_cmd.add_argument("--regions", nargs="+", required=True)

    revoke_cmd = add_command("revoke", _run_revoke, output_parser)
    revoke_cmd.add_argument("role")
    revoke_cmd.add_argument("warehouse_dir")
    revoke_cmd.add_argument(
        "--regions",
        nargs="+",
        default=[],
        help="only these; by default all that the role has",
    )

    export_cmd = add_command("export", _run_export)
    export_cmd.add_argument("warehouse_dir")
    export_cmd.add_argument("location")

    add_command("test", _run_test).add_argument("warehouse_dir")

    run_cmd = add_command("run", _run, output_parser)
    run_cmd.add_argument("job")
    run_cmd.add_argument("data_dir")
    run_cmd.add_argument(
        "--output-dir", help="where a job that stores something puts it"
    )
    run_cmd.add_argument(
        "--role", help="whose rows to read, for the jobs that are behind the row policy"
    )

    metrics_cmd = add_command("metrics", _run_metrics, output_parser)
    metrics_cmd.add_argument("data_dir")
    metrics_cmd.add_argument("metric", nargs="+")
    metrics_cmd.add_argument("--role", required=True)
    metrics_cmd.add_argument("--by", nargs="+", default=[], metavar="DIMENSION")
    metrics_cmd.add_argument(
        "--where",
        nargs="+",
        action="append",
        default=[],
        metavar=("DIMENSION", "VALUE"),
    )
    metrics_cmd.add_argument(
        "--allow-double-counting",
        action="store_true",
        help="add up subtrees that overlap",
    )

    stream_cmd = add_command("stream", _run_stream)
    stream_cmd.add_argument("job", choices=STREAMS)
    stream_cmd.add_argument(
        "inbox", help="the folder in which Parquet deliveries arrive"
    )
    stream_cmd.add_argument("warehouse_dir")
    stream_cmd.add_argument(
        "--every", metavar="INTERVAL", help='keep running, as with "5 minutes"'
    )
    return parser


def _run_list(options: argparse.Namespace) -> int:
    """List the jobs, metrics and dimensions."""
    print("Jobs")
    for name, job in available_jobs().items():
        print(f"  {name:30} {inspect.getdoc(job).splitlines()[0]}")
    print("Metrics")
    for name, metric in METRICS.items():
        print(f"  {name:30} {metric.additivity}, from {metric.fact}")
    print("Dimensions", *DIMENSIONS, sep="\n  ")
    return 0


def _run_refresh(options: argparse.Namespace) -> int:
    """Load the CSV exports, rebuild the marts and run the data tests."""
    result_df = refresh_warehouse(
        build_session(), options.csv_dir, options.warehouse_dir, options.role
    )
    return _output_result(result_df, "segment_migration", options)


def _run_load(options: argparse.Namespace) -> int:
    """Incrementally load new rows into an existing warehouse and update the affected marts."""
    star = StarSchema(build_session(), options.warehouse_dir)
    if not (
        export_paths := find_exports(
            star.spark, options.csv_dir, [*LOADABLE_TABLES, ROLE_MAP]
        )
    ):
        raise FileNotFoundError(f"{options.csv_dir} holds no export")
    source_dfs = {
        name: read_csv(star.spark, path) for name, path in export_paths.items()
    }
    return _output_result(
        apply_load(star, source_dfs, options.number), "fact_changes", options
    )


def _run_close(options: argparse.Namespace) -> int:
    """Rebuild the recent months of the subscription fact and its rollup."""
    star = StarSchema(build_session(), options.warehouse_dir)
    close_months(star, options.since, options.number)
    return _output_result(month_summary(star.warehouse), "month_summary", options)


def _run_restate(options: argparse.Namespace) -> int:
    """Load late-arriving and corrected exchange rates, and restate the stored USD amounts."""
    star = StarSchema(build_session(), options.warehouse_dir)
    return _output_result(
        restate(star, read_csv(star.spark, options.rates_csv)), "restatement", options
    )


def _run_roles(options: argparse.Namespace) -> int:
    """Replace the role map and show the updated row visibility per role."""
    spark = build_session()
    replace_access(
        Warehouse(spark, options.warehouse_dir),
        role_map=read_csv(spark, options.role_map_csv),
    )
    return _output_result(
        rls_visibility_matrix(spark, options.warehouse_dir), "visibility", options
    )


def _run_grant(options: argparse.Namespace) -> int:
    """Grant a role access to additional regions and show the updated row visibility per role."""
    spark = build_session()
    grant(Warehouse(spark, options.warehouse_dir), options.role, options.regions)
    return _output_result(
        rls_visibility_matrix(spark, options.warehouse_dir, [options.role]),
        "visibility",
        options,
    )


def _run_revoke(options: argparse.Namespace) -> int:
    """Revoke a role's access to regions and show the updated row visibility per role."""
    spark = build_session()
    revoke(Warehouse(spark, options.warehouse_dir), options.role, options.regions)
    return _output_result(
        rls_visibility_matrix(spark, options.warehouse_dir, [options.role]),
        "visibility",
        options,
    )


def _run_export(options: argparse.Namespace) -> int:
    """Export the 13 mart tables as CSV to <location>/<mart>, overwriting any previous export."""
    star = StarSchema(build_session(), options.warehouse_dir)
    export_marts(star.spark, star, options.location)
    return 0


def _run_test(options: argparse.Namespace) -> int:
    """Run the data tests and write the results to the audit layer; exit with status 1 if any test fails."""
    star = StarSchema(build_session(), options.warehouse_dir)
    return 0 if run_data_tests(star, star.warehouse) else 1


def _run(options: argparse.Namespace) -> int:
    """Run a job or report by name."""
    job = available_jobs().get(options.job)
    if job is None:
        raise InvalidRequest(f"Unknown job {options.job!r}; see the list command")
    if options.output_dir and "output_dir" not in inspect.signature(job).parameters:
        raise InvalidRequest(
            f"{options.job} stores nothing; use --csv to keep its result"
        )
    if bool(options.role) != ("role" in required_arguments(job)):
        raise InvalidRequest(
            f"{options.job} {'is not filtered by role' if options.role else 'needs --role'}"
        )
    job_kwargs = {
        name: value
        for name in ("output_dir", "role")
        if (value := getattr(options, name))
    }
    return _output_result(
        job(build_session(), options.data_dir, **job_kwargs), options.job, options
    )


def _run_metrics(options: argparse.Namespace) -> int:
    """Query the semantic model for metrics grouped by dimensions, using the given role."""
    star = StarSchema(build_session(), options.data_dir)
    filters = {
        name: [_KEYWORDS.get(value, value) for value in values]
        for name, *values in options.where
    }
    request = options.metric, options.by, filters
    result_df = query_metrics(
        star,
        *request,
        role=options.role,
        allow_double_counting=options.allow_double_counting,
    )
    return _output_result(result_df, "metrics", options)


def _run_stream(options: argparse.Namespace) -> int:
    """Stream new input files into the tables in <warehouse_dir>/streams/<job>."""
    star = StarSchema(build_session(), options.warehouse_dir)
    job = STREAMS[options.job](star, f"{star.warehouse.root}/streams/{options.job}")
    job.start(
        read_deliveries(star.spark, job.source, options.inbox), options.every
    ).awaitTermination()
    return 0


def _output_result(result_df: DataFrame, name: str, options: argparse.Namespace) -> int:
    if options.csv:
        print(export_csv(result_df, options.csv, name))
    else:
        result_df.orderBy(*result_df.columns).show(50, truncate=40)
    return 0
