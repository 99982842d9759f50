"""Per client and order day partial aggregates, and period features built from them.

Order lines are reduced to one narrow row per client and order day: line count,
exact decimal sales with the sum of any non-finite values, invoice-lag sum and
count.  This is a partial aggregate, so each map task sends at most one row per
client and day it saw, and a client that owns a third of all lines reaches the
shuffle as a few rows per order day.

Distinct counts of a period become sums over its days as well: repeats of a value
are removed by client, period and value, and each value counts on the last day that
has it.  A value seen on a client's first order day alone thus counts on that day,
which the features leave out.  No row ever holds a set of values.

The streaming job also keeps sets of values per day, as later deliveries may repeat
them; its rows for the same client and day merge by adding and uniting.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.arithmetic import amount, is_finite
from churnlens.functions.periods import period_end
from churnlens.operators.panel import PANEL_FEATURES
from churnlens.session import spread

_SETS = {
    "order_channel": "channels",
    "branch_id": "branches",
    "product_id": "products",
    "date_invoice": "invoices",
}
_COUNTS = {"channels": "n_channels", "branches": "n_branches", "products": "n_products", "invoices": "n_order"}
SALES_TYPE = "decimal(38,6)"
#: A sketch of 2^14 places has a standard error under 1 %.
SKETCH_BITS = 14


def _totals() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(amount("sales_net")).cast(SALES_TYPE).alias("sales_dec"),
        F.sum(F.when(~is_finite("sales_net"), F.col("sales_net"))).alias("sales_nonfinite"),
        F.sum(F.datediff("date_invoice", "date_order")).cast("long").alias("lag_sum"),
        F.count("date_invoice").alias("lag_n"),
    ]


def day_totals(lines: DataFrame, also_by: tuple[str, ...] = ()) -> DataFrame:
    """Additive partial aggregates of typed lines per client, order day and columns ``also_by``."""
    return lines.groupBy("client_id", "date_order", *also_by).agg(*_totals())


def day_deltas(joined_lines: DataFrame) -> DataFrame:
    """``day_totals`` with the day's sets of values, as the streaming state keeps them."""
    aggs = _totals()
    for src, name in _SETS.items():
        aggs += [F.collect_set(src).alias(name), F.max(F.col(src).isNull().cast("int")).alias(f"{name}_null")]
    return joined_lines.groupBy("client_id", "date_order").agg(*aggs)


def line_values(lines: DataFrame, keep: tuple[str, ...] = ()) -> list[DataFrame]:
    """``client_id``, ``date_order``, columns ``keep``, ``kind`` and ``value`` of every line, a table per counted column.

    Each table is reduced on its own, in its column's own type.  A task thus holds the
    different values of one column at a time, not those of all columns as texts.
    """
    return [lines.select("client_id", "date_order", *keep, F.lit(name).alias("kind"), F.col(src).alias("value")) for src, name in _SETS.items()]


def state_values(days: DataFrame) -> list[DataFrame]:
    """``line_values`` from the sets of streamed day rows, all in one table."""

    def values(name: str) -> Column:
        null = F.when(F.col(f"{name}_null") == 1, F.array(F.lit(None).cast("string"))).otherwise(F.array().cast("array<string>"))
        both = F.concat(F.col(name).cast("array<string>"), null)
        return F.transform(both, lambda v: F.struct(F.lit(name).alias("kind"), v.alias("value")))

    return [days.select("client_id", "date_order", F.inline(F.concat(*[values(name) for name in _SETS.values()])))]


def with_value_counts(days: DataFrame, values: list[DataFrame], period: str) -> DataFrame:
    """Day rows with the number of distinct values whose last day in their period it is; null is a value."""

    def last(own: DataFrame) -> DataFrame:
        dated = spread(own.withColumn("date", period_end("date_order", period)), "client_id", "date", "value")
        found = dated.groupBy("client_id", "date", "kind", "value").agg(F.max("date_order").alias("date_order"))
        return found.select("client_id", "date_order", "kind")

    # Few values share a last day before they meet, so they are dealt out first and counted afterwards.
    counts = spread(reduce(DataFrame.unionByName, map(last, values)), "client_id", "date_order").groupBy("client_id", "date_order").agg(
        *[F.count_if(F.col("kind") == kind).alias(name) for kind, name in _COUNTS.items()]
    )
    return days.join(counts, ["client_id", "date_order"], "left")


ADDITIVE = ["n_lines", "sales_dec", "sales_nonfinite", "lag_sum", "lag_n"]


def with_multiplicity(days: DataFrame, k: str | Column) -> DataFrame:
    """Scale additive parts by ``k``: the day's lines joined to ``k`` relationship rows."""
    kc = F.col(k) if isinstance(k, str) else k
    return days.withColumns(
        {
            "n_lines": F.col("n_lines") * kc,
            "sales_dec": (F.col("sales_dec") * kc.cast("decimal(20,0)")).cast(SALES_TYPE),
            "sales_nonfinite": F.col("sales_nonfinite") * kc.cast("double"),
            "lag_sum": F.col("lag_sum") * kc,
            "lag_n": F.col("lag_n") * kc,
        }
    )


def day_profile(days: DataFrame) -> DataFrame:
    """First and last order day per client from day rows."""
    return days.groupBy("client_id").agg(
        F.min("date_order").alias("date_order_first"), F.max("date_order").alias("date_order_last")
    )


def _merged_totals() -> list[Column]:
    return [
        F.sum("n_lines").alias("n_lines"),
        F.sum("sales_dec").cast(SALES_TYPE).alias("sales_dec"),
        F.sum("sales_nonfinite").alias("sales_nonfinite"),
        F.sum("lag_sum").alias("lag_sum"),
        F.sum("lag_n").alias("lag_n"),
    ]


def merge_totals(deltas: DataFrame) -> DataFrame:
    """Additive parts of the same client and day from several batches, in one row."""
    return deltas.groupBy("client_id", "date_order").agg(*_merged_totals())


def merge_days(deltas: DataFrame) -> DataFrame:
    """``merge_totals`` with the day's sets of values united."""
    aggs = _merged_totals()
    for name in _SETS.values():
        aggs += [F.array_distinct(F.flatten(F.collect_list(name))).alias(name), F.max(f"{name}_null").alias(f"{name}_null")]
    return deltas.groupBy("client_id", "date_order").agg(*aggs)


def periods_from_days(
    days: DataFrame, period: str = "3mo", keep_span: bool = False, also_by: tuple[str, ...] = ()
) -> DataFrame:
    """Period features from day rows ``with_value_counts``; each client's first order day is left out.

    With ``keep_span`` the rows also carry the client's first and last order day
    (over all days, the first included), taken from the same per-client window,
    so no second pass over the input is needed for the client profile.  Columns
    ``also_by`` tell apart several sets of days of one client.
    """
    by_client = Window.partitionBy("client_id", *also_by)
    w = by_client.orderBy("date_order")
    gapped = days.withColumn("order_time", F.datediff("date_order", F.lag("date_order").over(w)))
    if keep_span:
        gapped = gapped.withColumns(
            {
                "date_order_first": F.min("date_order").over(by_client),
                "date_order_last": F.max("date_order").over(by_client),
            }
        )
    gapped = gapped.where(F.col("order_time").isNotNull()).withColumn("date", period_end("date_order", period))
    decimal_total = F.sum("sales_dec").cast("double")
    non_finite = F.sum("sales_nonfinite")
    sales = F.when(non_finite.isNotNull(), non_finite + F.coalesce(decimal_total, F.lit(0.0))).otherwise(decimal_total)
    lag_n = F.sum("lag_n")

    span = [F.min("date_order_first").alias("date_order_first"), F.max("date_order_last").alias("date_order_last")]
    out = gapped.groupBy("client_id", "date", *also_by).agg(
        sales.alias("sales_net"),
        (F.sum(F.col("order_time") * F.col("n_lines")) / F.sum("n_lines")).cast("long").alias("order_time"),
        F.sum("n_channels").alias("n_channels"),
        F.sum("n_branches").alias("n_branches"),
        F.sum("n_products").alias("n_products"),
        F.sum("n_order").alias("n_order"),
        F.when(lag_n > 0, F.sum("lag_sum") / lag_n).cast("long").alias("payment_time"),
        *(span if keep_span else []),
    )
    extra = ["date_order_first", "date_order_last"] if keep_span else []
    return out.select("client_id", "date", *also_by, *PANEL_FEATURES, *extra)


def period_line_counts(days: DataFrame, period: str = "3mo") -> DataFrame:
    """Lines per client and period, each client's first order day left out."""
    return (
        _without_first_day(days, period)
        .groupBy("client_id", "date")
        .agg(F.sum("n_lines").cast("long").alias("n_lines"))
    )


def _without_first_day(days: DataFrame, period: str) -> DataFrame:
    w = Window.partitionBy("client_id").orderBy("date_order")
    return (
        days.withColumn("_prev", F.lag("date_order").over(w))
        .where(F.col("_prev").isNotNull())
        .withColumn("date", period_end("date_order", period))
    )


def approx_distinct_counts(lines: DataFrame, gaps: DataFrame, period: str = "3mo") -> DataFrame:
    """Estimated distinct products and branches per client and period.

    One aggregate over the lines keeps a HyperLogLog sketch of fixed size for both
    columns per client and day; the days with an order gap in ``gaps`` are then
    united per period.  A null among the values adds one.
    """
    counted = {"product_id": "n_products", "branch_id": "n_branches"}
    sketches, estimates = [], []
    for src, name in counted.items():
        sketches += [F.hll_sketch_agg(src, SKETCH_BITS).alias(name), F.max(F.col(src).isNull().cast("int")).alias(f"{name}_null")]
        estimates.append((F.hll_sketch_estimate(F.hll_union_agg(name)) + F.max(f"{name}_null")).cast("long").alias(name))
    per_day = lines.groupBy("client_id", "date_order").agg(*sketches)
    kept = per_day.join(gaps.select("client_id", "date_order"), ["client_id", "date_order"])
    return kept.groupBy("client_id", period_end("date_order", period).alias("date")).agg(*estimates)
