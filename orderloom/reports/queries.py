"""Entry points for running the reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.reports import (
    customers,
    delivery,
    order_history,
    products,
    purchasing,
    sales,
    suppliers,
)
from orderloom.schemas.source import CUSTOMER, ITEM, OFFER, ORDER
from orderloom.sources.parquet import read_table


def _read_warehouse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_orders")


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, items and revenue by month, customer region and segment, with all subtotals."""
    return sales.revenue_cube(_read_warehouse_orders(spark, data_dir))


def margin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, supply cost and margin by brand, by manufacturer and overall."""
    return sales.margin_rollup(_read_warehouse_orders(spark, data_dir))


def trade_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trade flows from each supplier nation to each customer nation."""
    return sales.trade_flows(_read_warehouse_orders(spark, data_dir))


def delay_by_shipmode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery delay by shipping mode and order priority."""
    return delivery.delay_by_shipmode(_read_warehouse_orders(spark, data_dir))


def on_time_orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of orders delivered fully on time and without returns, by month and region."""
    return delivery.on_time_orders_by_month(_read_warehouse_orders(spark, data_dir))


def returns_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate by weeks late and market segment."""
    return delivery.returns_by_lateness(_read_warehouse_orders(spark, data_dir))


def items_in_transit_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items in transit, and how many of them are overdue, by day and shipping mode."""
    return delivery.items_in_transit_daily(read_table(spark, data_dir, ITEM))


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each supplier's volume, revenue, lateness, returns and regional on-time rank."""
    return suppliers.supplier_scorecard(_read_warehouse_orders(spark, data_dir))


def supplier_rolling_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's late delivery rate over the trailing 90 days."""
    return suppliers.rolling_late_rate(read_table(spark, data_dir, ITEM))


def stock_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate supplier stock to open demand, earliest commit date first, and report the shortfall."""
    items = read_table(spark, data_dir, ITEM)
    offers = read_table(spark, data_dir, OFFER)
    return purchasing.allocate_stock(items, offers)


def cheapest_offer_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's cheapest supplier and the savings from buying only there."""
    items = read_table(spark, data_dir, ITEM)
    offers = read_table(spark, data_dir, OFFER)
    return purchasing.cheapest_offer_savings(items, offers)


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by order count for each customer region and quarter."""
    return products.top_products_by_region(_read_warehouse_orders(spark, data_dir))


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes."""
    return products.revenue_classes(read_table(spark, data_dir, ITEM))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return products.bought_together(read_table(spark, data_dir, ITEM))


def customer_reorder_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's gaps between order dates and days of inactivity."""
    orders = read_table(spark, data_dir, ORDER)
    return customers.reorder_gaps(read_table(spark, data_dir, CUSTOMER), orders)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers over the trailing 30 days for each order date."""
    return customers.active_customers(read_table(spark, data_dir, ORDER))


def customer_statements_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one statement per customer and month, with nested orders and items."""
    orders = read_table(spark, data_dir, ORDER)
    items = read_table(spark, data_dir, ITEM)
    return customers.monthly_statements(orders, items)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status periods of each order in the operational database."""
    return order_history.status_periods(read_table(spark, data_dir, "purchase_orders"))
