"""Client x period panel computed straight from lines with their order gaps.

The feature build derives the same panel from per-day partial aggregates
(``operators.daily``), which needs less data movement; this line-grain form is
the direct statement of each feature and the reference SQL mirrors it.  Every
aggregate is partial (combined map-side before the shuffle), and distinct
counts use per-group sets bounded by the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.arithmetic import distinct_count_with_null, exact_sum, truncated_mean
from churnlens.functions.periods import period_end

PANEL_FEATURES = [
    "sales_net",
    "order_time",
    "n_channels",
    "n_branches",
    "n_products",
    "n_order",
    "payment_time",
]


def with_period(lines: DataFrame, period: str = "3mo") -> DataFrame:
    """Add ``date``, the exclusive end of the calendar period holding ``date_order``."""
    return lines.withColumn("date", period_end("date_order", period))


def period_buckets(lines: DataFrame, period: str = "3mo") -> DataFrame:
    """Lines per client and period, repeated lines counted each time."""
    return with_period(lines, period).groupBy("client_id", "date").agg(F.count(F.lit(1)).alias("n_lines"))


def sales_expr():
    return exact_sum("sales_net").alias("sales_net")


def order_time_expr():
    return truncated_mean("order_time").alias("order_time")


def payment_time_expr():
    return truncated_mean(F.datediff("date_invoice", "date_order")).alias("payment_time")


def distinct_count_exprs():
    return [
        distinct_count_with_null("order_channel").alias("n_channels"),
        distinct_count_with_null("branch_id").alias("n_branches"),
        distinct_count_with_null("product_id").alias("n_products"),
        distinct_count_with_null("date_invoice").alias("n_order"),
    ]


def _aggregate(lines: DataFrame, period: str, exprs) -> DataFrame:
    return with_period(lines, period).groupBy("client_id", "date").agg(*exprs)


def period_features(lines: DataFrame, period: str = "3mo") -> DataFrame:
    """One row per client and period with lines (first order days already removed).

    sales_net: exact sum; order_time and payment_time: line-weighted means cut
    toward zero; n_channels, n_branches, n_products, n_order: distinct order
    channels, branches, products and invoice days, null counting as a value.
    """
    counts = distinct_count_exprs()
    return _aggregate(
        lines,
        period,
        [sales_expr(), order_time_expr(), counts[0], counts[1], counts[2], counts[3], payment_time_expr()],
    ).select("client_id", "date", *PANEL_FEATURES)


# Reference SQL (DuckDB) for the panel.  PERIOD_END_SQL maps a period length to the
# expression of its exclusive end for {d}.
PERIOD_END_SQL = {
    "3mo": "CAST(date_trunc('quarter', {d}) + INTERVAL 3 MONTH AS DATE)",
    "1mo": "CAST(date_trunc('month', {d}) + INTERVAL 1 MONTH AS DATE)",
    "1w": "CAST(date_trunc('week', {d}) + INTERVAL 7 DAY AS DATE)",
}


def panel_sql(period: str = "3mo") -> str:
    """Stage body of the period features over ``gap_lines``."""
    from churnlens.functions.arithmetic import DISTINCT_WITH_NULL_SQL, EXACT_SUM_SQL, TRUNCATED_MEAN_SQL

    end = PERIOD_END_SQL[period].format(d="date_order")
    return f"""
SELECT client_id, {end} AS date,
       {EXACT_SUM_SQL.format(c="sales_net")} AS sales_net,
       {TRUNCATED_MEAN_SQL.format(c="order_time")} AS order_time,
       {DISTINCT_WITH_NULL_SQL.format(c="order_channel")} AS n_channels,
       {DISTINCT_WITH_NULL_SQL.format(c="branch_id")} AS n_branches,
       {DISTINCT_WITH_NULL_SQL.format(c="product_id")} AS n_products,
       {DISTINCT_WITH_NULL_SQL.format(c="date_invoice")} AS n_order,
       {TRUNCATED_MEAN_SQL.format(c="date_invoice - date_order")} AS payment_time
FROM gap_lines GROUP BY ALL
"""


PERIOD_BUCKETS_SQL = f"""
SELECT client_id, {PERIOD_END_SQL["3mo"].format(d="date_order")} AS date, count(*) AS n_lines
FROM gap_lines GROUP BY ALL
"""
