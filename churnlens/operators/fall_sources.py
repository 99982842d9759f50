"""Where churning clients cut their buying: the products, branches and channels that lost the sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.arithmetic import amount
from churnlens.functions.periods import period_end

DIMENSIONS = ["product_id", "branch_id", "order_channel"]


def sales_falls(labelled: DataFrame) -> DataFrame:
    """Each fall of a client's sales: its period ``before`` and the client's next period ``after``."""
    following = F.lead("date").over(Window.partitionBy("client_id").orderBy("date"))
    return labelled.select("client_id", "churn", F.col("date").alias("before"), following.alias("after")).where("churn = 1").drop("churn")


def sales_fall_sources(typed_lines: DataFrame, gap_days: DataFrame, relation_rows: DataFrame, labelled: DataFrame, period: str = "3mo") -> DataFrame:
    """Per dimension and value on lines around a fall: falls that had it, falls that dropped it, and sales before and after.

    ``gap_days`` are the clients' order days but the first, and ``relation_rows`` their numbers ``_k`` of relationship
    rows, each of which counts a line once more.  A period that ends one fall and starts the next counts in both.
    Null is a value; NaN and infinite sales are left out.  Lines meet the falls by client and day, so that a
    client with many lines is spread over its days.
    """
    sides = F.array(F.struct(F.col("before").alias("date"), F.lit(False).alias("late")), F.struct(F.col("after").alias("date"), F.lit(True).alias("late")))
    falls = sales_falls(labelled).join(relation_rows, "client_id").select("client_id", "_k", "before", F.inline(sides))
    days = gap_days.select("client_id", "date_order", period_end("date_order", period).alias("date")).join(falls, ["client_id", "date"])
    # One row per day with the falls it belongs to, so that the join does not repeat lines.
    days = days.groupBy("client_id", "date_order").agg(F.max("_k").alias("_k"), F.collect_set(F.struct("before", "late")).alias("falls"))
    near = typed_lines.join(days, ["client_id", "date_order"]).select("client_id", "_k", "falls", amount("sales_net").alias("sales"), *DIMENSIONS)
    values = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in DIMENSIONS])
    # Lines become sums before they are repeated for the falls of their day.
    sums = near.select("client_id", "_k", "falls", "sales", F.inline(values)).groupBy("dimension", "value", "client_id", "_k", "falls").agg(F.sum("sales").alias("sales"))
    sums = sums.select("dimension", "value", "client_id", (F.col("sales") * F.col("_k").cast("decimal(9,0)")).cast("decimal(38,6)").alias("sales"), F.inline("falls"))
    late = F.col("late")
    by_fall = sums.groupBy("dimension", "value", "client_id", "before").agg(
        F.bool_or(~late).alias("had"), F.bool_or(late).alias("kept"), F.sum(F.when(~late, F.col("sales"))).alias("was"), F.sum(F.when(late, F.col("sales"))).alias("now")
    )
    total = lambda name: F.coalesce(F.sum(name).cast("double"), F.lit(0.0))
    return by_fall.groupBy("dimension", "value").agg(
        F.count_if("had").alias("n_before"),
        F.count_if(F.col("had") & ~F.col("kept")).alias("n_dropped"),
        total("was").alias("sales_before"),
        total("now").alias("sales_after"),
    )


# Reference SQL (DuckDB) over the stages ``labelled`` and ``gap_lines``.
SALES_FALL_SOURCES_SQL = """
SELECT dimension, value, count(DISTINCT fall) FILTER (WHERE NOT late) AS n_before,
       count(DISTINCT fall) FILTER (WHERE NOT late) - count(DISTINCT fall) FILTER (WHERE NOT late AND kept) AS n_dropped,
       coalesce(CAST(sum(sales) FILTER (WHERE NOT late) AS DOUBLE), 0) AS sales_before,
       coalesce(CAST(sum(sales) FILTER (WHERE late) AS DOUBLE), 0) AS sales_after
FROM (SELECT *, bool_or(late) OVER (PARTITION BY dimension, value, fall) AS kept
      FROM (SELECT (f.client_id, f.before) AS fall, CAST(date_trunc('quarter', g.date_order) + INTERVAL 3 MONTH AS DATE) = f.after AS late,
                   CASE WHEN isfinite(g.sales_net) THEN CAST(g.sales_net AS DECIMAL(28,6)) END AS sales,
                   unnest(['product_id', 'branch_id', 'order_channel']) AS dimension,
                   unnest([CAST(g.product_id AS VARCHAR), CAST(g.branch_id AS VARCHAR), g.order_channel]) AS value
            FROM (SELECT client_id, churn, date AS before, lead(date) OVER (PARTITION BY client_id ORDER BY date) AS after FROM labelled) f
            JOIN gap_lines g ON g.client_id = f.client_id
             AND CAST(date_trunc('quarter', g.date_order) + INTERVAL 3 MONTH AS DATE) IN (f.before, f.after)
            WHERE f.churn = 1))
GROUP BY dimension, value
"""
