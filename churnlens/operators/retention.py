"""Who stays, returns, grows or falls silent, from the order lines alone.

These reports need no relationship row and no model: they show departures that the churn
label, which compares a client's active periods, cannot see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.arithmetic import EXACT_SUM_SQL, amount, is_finite
from churnlens.functions.periods import period_end


def client_quarters(parsed: DataFrame) -> DataFrame:
    """Per client and quarter with lines: exact finite sales, and the sum of NaN and infinite ones."""
    usable = parsed.where("client_id is not null and date_order is not null")
    return usable.groupBy("client_id", period_end("date_order", "3mo").alias("date")).agg(
        F.sum(amount("sales_net")).alias("sales"), F.sum(F.when(~is_finite("sales_net"), F.col("sales_net"))).alias("other_sales")
    )


def cohort_retention(parsed: DataFrame) -> DataFrame:
    """Per quarter of first order (``cohort``) and later quarter: clients still ordering, and their sales.

    A client who pauses and returns counts again.  NaN sales make a sum NaN; it is null if all sales are.
    """
    quarters = client_quarters(parsed).withColumn("cohort", F.min("date").over(Window.partitionBy("client_id")))
    finite, other = F.sum("sales").cast("double"), F.sum("other_sales")
    total = F.when(other.isNotNull(), other + F.coalesce(finite, F.lit(0.0))).otherwise(finite)
    active = quarters.groupBy("cohort", "date").agg(F.count(F.lit(1)).alias("n_active"), total.alias("sales_net"))
    # A few rows per cohort: all its clients are active in its own quarter.
    active = active.withColumn("n_clients", F.max(F.when(F.col("date") == F.col("cohort"), F.col("n_active"))).over(Window.partitionBy("cohort")))
    since = F.round(F.months_between("date", "cohort") / 3).cast("int").alias("quarters_since")
    return active.select("cohort", "date", since, "n_clients", "n_active", (F.col("n_active") / F.col("n_clients")).alias("retention"), "sales_net")


def sales_bridge(parsed: DataFrame) -> DataFrame:
    """Per quarter, how clients moved its total sales: new, returned, grew, shrank, level or left.

    NaN and infinite sales are left out.
    """
    quarters = client_quarters(parsed).select("client_id", "date", F.coalesce("sales", F.lit(0)).alias("sales"))
    by_client = Window.partitionBy("client_id").orderBy("date")
    previous, following = F.add_months("date", -3), F.add_months("date", 3)
    near = quarters.withColumns({"last_date": F.lag("date").over(by_client), "last_sales": F.lag("sales").over(by_client), "next_date": F.lead("date").over(by_client)})
    movement = (
        F.when(F.col("last_date").isNull(), "new")
        .when(F.col("last_date") < previous, "returned")
        .when(F.col("sales") > F.col("last_sales"), "grew")
        .when(F.col("sales") < F.col("last_sales"), "shrank")
        .otherwise("level")
    )
    before = F.when(F.col("last_date") == previous, F.col("last_sales")).otherwise(0)
    here = near.select("date", movement.alias("movement"), before.alias("before"), "sales")
    gone = near.where((F.col("next_date").isNull() | (F.col("next_date") > following)) & (following <= quarters.agg(F.max("date")).scalar()))
    gone = gone.select(following.alias("date"), F.lit("left").alias("movement"), F.col("sales").alias("before"), F.lit(0).alias("sales"))
    return here.union(gone).groupBy("date", "movement").agg(
        F.count(F.lit(1)).alias("n_clients"), F.sum("before").cast("double").alias("sales_before"), F.sum("sales").cast("double").alias("sales")
    )


def order_silence(parsed: DataFrame) -> DataFrame:
    """Clients with at least two order days: how long they have been silent, against their own gaps between orders."""
    days = parsed.where("client_id is not null and date_order is not null").select("client_id", "date_order").distinct()
    by_client = Window.partitionBy("client_id")
    gap = F.datediff("date_order", F.lag("date_order").over(by_client.orderBy("date_order"))).cast("long")
    gaps = days.withColumns({"gap": gap, "date_order_last": F.max("date_order").over(by_client)}).where("gap is not null")
    silent = F.datediff(days.agg(F.max("date_order")).scalar(), "date_order_last").cast("long")
    return gaps.withColumn("days_silent", silent).groupBy("client_id", "date_order_last", "days_silent").agg(
        F.count(F.lit(1)).alias("n_gaps"),
        F.expr("percentile_disc(0.5) within group (order by gap)").cast("long").alias("median_gap"),
        F.max("gap").alias("longest_gap"),
        F.avg((F.col("gap") < F.col("days_silent")).cast("double")).alias("share_shorter"),
    )


# Reference SQL (DuckDB) over the view order_lines.
_QUARTERS_SQL = """
WITH parsed AS (
  SELECT client_id, sales_net, CASE WHEN regexp_full_match(date_order, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN CAST(try_strptime(date_order, '%Y-%m-%d') AS DATE) END AS day FROM order_lines WHERE client_id IS NOT NULL),
dated AS (SELECT *, CAST(date_trunc('quarter', day) + INTERVAL 3 MONTH AS DATE) AS date FROM parsed WHERE day IS NOT NULL)
"""

COHORT_RETENTION_SQL = _QUARTERS_SQL + f""",
cohorts AS (SELECT client_id, min(date) AS cohort FROM dated GROUP BY client_id),
sizes AS (SELECT cohort, count(*) AS n_clients FROM cohorts GROUP BY cohort)
SELECT cohort, date, CAST(datediff('month', cohort, date) / 3 AS INTEGER) AS quarters_since, n_clients,
       count(DISTINCT client_id) AS n_active, count(DISTINCT client_id) / n_clients AS retention,
       {EXACT_SUM_SQL.format(c="sales_net")} AS sales_net
FROM dated JOIN cohorts USING (client_id) JOIN sizes USING (cohort) GROUP BY cohort, date, n_clients
"""

SALES_BRIDGE_SQL = _QUARTERS_SQL + """,
sold AS (SELECT client_id, date, coalesce(sum(CASE WHEN isfinite(sales_net) THEN CAST(sales_net AS DECIMAL(28,6)) END), 0) AS sales
         FROM dated GROUP BY client_id, date),
quarters AS (SELECT DISTINCT date FROM (SELECT date FROM sold UNION ALL SELECT CAST(date + INTERVAL 3 MONTH AS DATE) FROM sold)
             WHERE date <= (SELECT max(date) FROM sold)),
firsts AS (SELECT client_id, min(date) AS first FROM sold GROUP BY client_id),
pairs AS (SELECT q.date, f.first, a.sales AS now, b.sales AS was
         FROM quarters q CROSS JOIN firsts f
         LEFT JOIN sold a ON a.client_id = f.client_id AND a.date = q.date
         LEFT JOIN sold b ON b.client_id = f.client_id AND b.date = CAST(q.date - INTERVAL 3 MONTH AS DATE))
SELECT date, CASE WHEN now IS NULL THEN 'left' WHEN first = date THEN 'new' WHEN was IS NULL THEN 'returned'
                  WHEN now > was THEN 'grew' WHEN now < was THEN 'shrank' ELSE 'level' END AS movement,
       count(*) AS n_clients, CAST(sum(coalesce(was, 0)) AS DOUBLE) AS sales_before, CAST(sum(coalesce(now, 0)) AS DOUBLE) AS sales
FROM pairs WHERE now IS NOT NULL OR was IS NOT NULL GROUP BY ALL
"""

ORDER_SILENCE_SQL = _QUARTERS_SQL + """,
days AS (SELECT DISTINCT client_id, day FROM dated),
gaps AS (SELECT client_id, CAST(day - lag(day) OVER (PARTITION BY client_id ORDER BY day) AS BIGINT) AS gap FROM days),
lasts AS (SELECT client_id, max(day) AS last, CAST((SELECT max(day) FROM days) - max(day) AS BIGINT) AS silent FROM days GROUP BY client_id)
SELECT client_id, last AS date_order_last, silent AS days_silent, count(gap) AS n_gaps, quantile_disc(gap, 0.5) AS median_gap,
       max(gap) AS longest_gap, count(*) FILTER (WHERE gap < silent) / count(gap) AS share_shorter
FROM gaps JOIN lasts USING (client_id) WHERE gap IS NOT NULL GROUP BY client_id, last, silent
"""
