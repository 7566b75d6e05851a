"""Entry points that run the network analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.networks import trade
from orderloom.schemas.source import ITEM, OFFER, ORDER
from orderloom.sources.parquet import read_table


def supplier_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group suppliers into networks connected by the products they have in common."""
    return trade.supplier_networks(read_table(spark, data_dir, OFFER))


def trade_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers and suppliers by PageRank centrality in the trade graph."""
    return trade.trade_rank(
        read_table(spark, data_dir, ORDER), read_table(spark, data_dir, ITEM)
    )
