"""Query plan checks for scalability issues that results on small datasets can't reveal."""

import re
from types import SimpleNamespace

import pytest
from orderloom.operators.joins import enrich, lookup
from orderloom.operators.nesting import nest, nest_owned
from orderloom.plans.enrichment import enriched_items
from orderloom.plans.nested_load import build_nested_orders
from orderloom.plans.projections import select_item_fields
from orderloom.plans.screening import Screening
from orderloom.plans.typed_load import TYPED_TABLES, build_typed_orders
from orderloom.reports import queries as reports
from orderloom.reports.customers import monthly_statements
from orderloom.runtime.scratch import create_scratch_folder, get_scratch_root
from orderloom.schemas.source import ITEM
from orderloom.sources.delimited import parse_quoted_field_arrays, split_fields
from orderloom.sources.parquet import read_sources, read_table
from tests.comparing import final_plan


@pytest.fixture(autouse=True)
def whole_plans(settings):
    settings(
        {
            "spark.sql.maxMetadataStringLength": 9999,
            "spark.sql.debug.maxToStringFields": 99,
        }
    )


@pytest.fixture
def everything_is_large(settings):
    """Disable auto-broadcast joins and lower the AQE skew thresholds to simulate large tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda left, right: enrich(left, right, "key"),
        lambda left, right: lookup(left, right, "key", "name"),
        lambda left, right: nest(left, right, "key", "names"),
    ],
    ids=["enrich", "lookup", "nest"],
)
def test_skewed_join_key_is_split_across_tasks(spark, everything_is_large, join):
    left = spark.range(0, 6000, 1, 6).selectExpr(
        "IF(id % 3 = 0, 0, id) key", "md5(string(id)) m"
    )
    right = spark.range(6000).selectExpr("id AS key", "string(id) AS name")
    assert "skew=true" in final_plan(join(left, right))


def shuffle_keys(plan):
    """Return the first key of each hash shuffle, in reverse execution order."""
    return re.findall(r"- Exchange hashpartitioning\(\W*(\w+)", plan)


def test_orphan_rows_are_dropped_before_collect_list(spark, everything_is_large):
    child_df = spark.range(100).selectExpr("id % 7 AS key", "id AS n")
    plan = final_plan(nest_owned(spark.range(3).toDF("key"), child_df, "key", "kids"))
    assert "Inner" in plan[plan.index("partial_collect_list") :]
    assert "Exchange" not in plan[plan.index("collect_list") : plan.index("Inner")]


def test_loads_stay_within_shuffle_limits(spark, everything_is_large, small_dir):
    nested_df = build_nested_orders(Screening(read_sources(spark, small_dir)))
    assert len(shuffle_keys(final_plan(nested_df))) <= 20

    typed_tables = {name: read_table(spark, small_dir, name) for name in TYPED_TABLES}
    plan = final_plan(build_typed_orders(typed_tables)[0])
    assert len(shuffle_keys(plan)) <= 12 and "SortAggregate" not in plan


def test_skewed_customer_orders_are_sorted_by_day_first(spark, many_tasks, small_dir):
    orders = spark.range(6000).selectExpr(
        "IF(id % 3 = 0, 3, id) AS custkey",
        "-id - 1 AS orderkey",
        """concat('"2024-1-', 31 - id % 31, '"') AS orderdate""",
        "'1' AS totalprice",
    )
    statements = monthly_statements(orders, read_table(spark, small_dir, ITEM))
    plan = final_plan(statements)
    assert re.search(r"(?s)\(custkey#\w+, order_month#.*\(custkey#\w+, day#", plan)
    (skewed_statement,) = statements.filter("custkey = 3").collect()
    actual = [
        (order.orderdate.day, order.orderkey) for order in skewed_statement.orders
    ]
    assert actual == sorted((31 - n % 31, -n - 1) for n in range(0, 6000, 3))


def test_skewed_item_offer_join_is_split_across_tasks(
    spark, everything_is_large, small_dir
):
    sources = read_sources(spark, small_dir)
    skewed_df = sources[ITEM].selectExpr("orderkey", "7L", "5L", *ITEM.columns[3:])
    sources[ITEM] = sources[ITEM].union(skewed_df).union(skewed_df)
    plan = final_plan(enriched_items(Screening(sources)))
    assert re.search(r"Join\(skew=true\) \[coalesce\(partkey", plan)


def test_load_avoids_expensive_operators_and_prunes_comment_columns(spark, small_dir):
    plan = final_plan(build_nested_orders(Screening(read_sources(spark, small_dir))))
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition|comment", plan
    )


def test_parsing_codegen_stays_below_jit_limit(spark, settings, small_dir, capsys):
    """Methods over 8000 bytes are interpreted, not JIT-compiled, and run several times slower."""
    settings({"spark.sql.adaptive.enabled": "false"})
    lines = read_table(spark, small_dir, "export_lines")
    dfs = [parse_quoted_field_arrays(lines)]
    for items in (
        read_table(spark, small_dir, ITEM),
        split_fields(lines, ITEM.columns),
    ):
        sources = Screening({ITEM: items})
        dfs += [sources.rejects(), select_item_fields(sources.accepted(ITEM))]
    for df in dfs:
        df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.mark.parametrize(
    "report",
    [
        reports.revenue_cube,
        reports.margin_rollup,
        reports.trade_flows,
        reports.delay_by_shipmode,
        reports.on_time_orders_by_month,
        reports.returns_by_lateness,
        reports.top_products_by_region,
    ],
)
def test_reports_prune_unused_item_fields(spark, small_dir, report):
    plan = final_plan(report(spark, small_dir))
    scans = re.findall(r"ReadSchema: .*items:array<struct<(.*?)>", plan)
    assert len(scans) == 1 and scans[0].count(":") <= 6


def test_top_products_applies_window_group_limit_before_shuffle(spark, small_dir):
    plan = final_plan(reports.top_products_by_region(spark, small_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    assert create_scratch_folder(spark, "test").startswith(
        get_scratch_root(spark).rstrip("/") + "/"
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
