"""Test query plans for scalability, including skewed joins with broadcasting disabled."""

import re
from unittest import mock

import pytest

from revmart.marts.star import StarSchema
from revmart.operators import trees
from revmart.reports import metrics, revenue
from tests.query_plans import final_plan

ROWS, ACCOUNTS = 60_000, 2_000


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    """Write skewed source tables in which account 0 and API key 0 each have a third of the fact rows."""
    output_dir = tmp_path_factory.mktemp("skewed")
    skewed_id = f"string(IF(id % 3 = 0, 0, id % {ACCOUNTS}))"
    event_date = "string(date_add(DATE'2023-01-01', int(id % 700)))"
    start_date = "'2022-01-01'"
    seq_id = "string(id)"
    row_id = "md5(string(id))"

    def generate_table(table, num_rows, **columns):
        select_exprs = (f"{expr} AS {column}" for column, expr in columns.items())
        spark.range(0, num_rows, 1, 8).selectExpr(*select_exprs).write.parquet(
            str(output_dir / f"{table}.parquet")
        )

    generate_table(
        "raw_accounts",
        ACCOUNTS,
        account_key=seq_id,
        account_id=seq_id,
        valid_from=start_date,
    )
    generate_table("raw_api_keys", ACCOUNTS, api_key_id=seq_id, assigned_at=start_date)
    generate_table("raw_fx_rates", 1, rate_id=seq_id)
    generate_table(
        "raw_subscriptions",
        ROWS,
        subscription_id=row_id,
        account_id=skewed_id,
        billing_month=event_date,
    )
    generate_table(
        "raw_usage_daily",
        ROWS,
        usage_id=row_id,
        account_id=skewed_id,
        api_key_id=skewed_id,
        usage_date=event_date,
    )
    return str(output_dir)


@pytest.fixture
def without_broadcasts(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
        }
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    ("fact", "joins"), [("fact_subscriptions", 1), ("fact_usage_daily", 2)]
)
def test_all_fact_joins_use_skew_optimization_for_hot_key(
    spark, skewed_dir, fact, joins
):
    fact_df = StarSchema(spark, skewed_dir).with_fixed("account_timelines")[fact]
    assert len(fact_df.collect()) == ROWS
    assert (
        re.findall(r"SortMergeJoin\S*", final_plan(fact_df))
        == ["SortMergeJoin(skew=true)"] * joins
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_resolve_ancestors_uses_skew_join_for_hot_parent_key(spark):
    parent_expr = f"md5(string(nullif(IF(id % 3 = 0 OR id < {ACCOUNTS}, 0, id % {ACCOUNTS}), id)))"
    nodes_df = spark.range(0, 2 * ROWS, 1, 8).selectExpr(
        "md5(string(id)) AS name", f"{parent_expr} AS parent"
    )
    with mock.patch.object(
        trees, "materialize", wraps=trees.materialize
    ) as materialize_spy:
        assert trees.resolve_ancestors(nodes_df, "name", "parent").count() == 2 * ROWS
    first_pass_df = materialize_spy.call_args_list[1].args[0]
    assert re.findall(r"SortMergeJoin\S*", final_plan(first_pass_df)) == [
        "SortMergeJoin(skew=true)"
    ]


def scanned_columns(df, configure) -> list[set[str]]:
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    schemas = re.findall(r"ReadSchema: struct<(.*)>", final_plan(df))
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def test_query_on_stored_marts_prunes_unused_columns(spark, configure, small_dir):
    result_df = metrics.metric_query(
        spark, small_dir, ["total_mrr"], ["segment"], role="SYSADMIN"
    )
    assert scanned_columns(result_df, configure) == [
        {"account_key", "mrr_amount"},
        {"account_key", "segment"},
    ]


def test_date_dimension_filter_triggers_dynamic_partition_pruning(
    spark, configure, small_dir
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    february_filter = {"dim_date_billing.year_month": "2024-02"}
    result_df = metrics.metric_query(
        spark, small_dir, ["total_mrr_usd"], [], february_filter, role="SYSADMIN"
    )
    assert result_df.collect()[0].total_mrr_usd == 196
    assert re.search(
        r"PartitionFilters: \[[^]]*dynamicpruningexpression\(month_key",
        final_plan(result_df),
    )


def test_derived_usage_skips_unneeded_account_join(spark, configure, messy_dir):
    scans = scanned_columns(
        metrics.usage_metrics(spark, messy_dir, "SYSADMIN"), configure
    )
    assert scans and not any("account_key" in scan for scan in scans)


def test_top_n_applies_window_group_limit_before_shuffle(spark, small_dir):
    plan = final_plan(revenue.top_accounts_by_region(spark, small_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_rollup_scans_only_monthly_mrr_columns(spark, configure, small_dir):
    rollup_df = StarSchema(spark, small_dir).derive("fact_hierarchy_rollup")
    assert {
        "account_id",
        "billing_month",
        "mrr_amount",
        "mrr_amount_usd",
    } in scanned_columns(rollup_df, configure)
