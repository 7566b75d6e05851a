"""Status history of orders in the operational database."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from orderloom.operators.windows import SlicedWindow
from orderloom.plans.order_changes import VERSION_ORDER


def status_periods(versions: DataFrame) -> DataFrame:
    """Collapse each order's consecutive versions with the same status into numbered periods.

    A period is valid until the next begins; the last is open-ended. The versions of one order may
    span many tasks.
    """
    version_window = SlicedWindow(["po"], VERSION_ORDER)
    sliced = version_window.slice(
        versions.select("po", *VERSION_ORDER, "status").distinct()
    )
    numbered = version_window.compute(
        sliced,
        totals={"version_no": lit(1)},
        previous={"old_status": col("status")},
        following={"next_change": col("change_id")},
    )
    is_period_start = expr("version_no = 1 OR status IS DISTINCT FROM old_status")

    # Also keep each order's final version, which is needed to count the versions in the last period.
    boundaries = numbered.withColumn("opens", is_period_start).filter(
        "opens OR next_change IS NULL"
    )
    periods = version_window.compute(
        boundaries.drop("old_status", "next_change"),
        totals={"period_no": col("opens").cast("int")},
        following={"next": struct("opens", "version_no", "modification_date")},
    )
    last_version = (
        "IF(next.opens, next.version_no - 1, coalesce(next.version_no, version_no))"
    )
    return periods.filter("opens").selectExpr(
        "po",
        "CAST(period_no AS INT) AS period_no",
        "status",
        "modification_date AS valid_from",
        "IF(next.opens, next.modification_date, NULL) AS valid_to",
        f"{last_version} - version_no + 1 AS versions",
    )
