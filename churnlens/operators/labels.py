"""Period-over-period changes, churn labels and the top-client cut.

Windows here are partitioned by client over the panel, which has one row per
client and active period, so even the largest client's partition holds only as
many rows as there are periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.arithmetic import relative_change
from churnlens.functions.ranking import top_n_per_group, with_global_position
from churnlens.operators.lines import drop_null_rows

# Panel feature -> name of its relative change; n_branches has none.
CHANGE_COLUMNS = {
    "sales_net": "sales_change",
    "order_time": "order_time_change",
    "n_channels": "channel_change",
    "n_products": "product_change",
    "n_order": "order_n_change",
    "payment_time": "payment_time_change",
}


def _by_client(also_by: tuple[str, ...] = ()):
    return Window.partitionBy("client_id", *also_by).orderBy("date")


def period_changes(panel: DataFrame, also_by: tuple[str, ...] = ()) -> DataFrame:
    """Relative change of six features from the client's previous observed period.

    The previous value is the latest non-null one in the client's earlier rows,
    however many periods back.  Rows with any null (each client's first period,
    rows with a null invoice lag) are then dropped; NaN and infinities stay.
    Columns ``also_by`` tell apart several panels of one client.
    """
    earlier = _by_client(also_by).rowsBetween(Window.unboundedPreceding, -1)
    changes = {
        name: relative_change(F.col(src), F.last(src, ignorenulls=True).over(earlier))
        for src, name in CHANGE_COLUMNS.items()
    }
    return drop_null_rows(panel.withColumns(changes))


def label_churn(changes: DataFrame, threshold: float = -0.5, also_by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``churn``: 1 when the client's next row has ``sales_change`` below ``threshold``.

    0 when it is at or above the threshold or NaN; null when there is no next row.
    """
    nxt = F.lead("sales_change").over(_by_client(also_by))
    return changes.withColumn("churn", (nxt < F.lit(threshold)).cast("int"))


# Salt buckets per period for the top-n cut.  The first level sorts a 1/64 share
# of a period per task; the second sorts at most 64 * n survivors per period.
TOP_N_BUCKETS = 64


def top_clients(
    labelled: DataFrame, n: int = 10_000, buckets: int = TOP_N_BUCKETS, by: tuple[str, ...] = ("date",)
) -> DataFrame:
    """The ``n`` highest-selling rows of each period (or group ``by``); ties go to the smaller client_id.

    NaN sales rank above every number.  Each period is ranked in salted buckets
    first, so no task sorts a whole period, and only the per-bucket top ``n``
    reach the final ranking.
    """
    return top_n_per_group(
        labelled,
        [*by],
        [F.col("sales_net").desc(), F.col("client_id").asc()],
        n,
        salt_col="client_id",
        buckets=buckets,
    )


def above_cut(labelled: DataFrame, n: int, by: tuple[str, ...]) -> DataFrame:
    """``labelled`` without most rows that cannot be among the ``n`` highest-selling of their group ``by``.

    Rows are counted by steps of sales, in the order of ``top_clients``; the steps below
    the one that holds place ``n`` drop out.  Only the counts are shuffled.
    """
    sales = F.col("sales_net")
    steps = F.signum(sales) * F.floor(F.log1p(F.abs(sales)) * 16).cast("double")
    # NaN comes first as a double too, and a null last.
    stepped = labelled.withColumn("_step", F.coalesce(steps, F.lit(float("-inf"))))
    counts = stepped.groupBy(*by, "_step").agg(F.count(F.lit(1)).alias("_rows"))
    higher = Window.partitionBy(*by).orderBy(F.desc("_step")).rowsBetween(Window.unboundedPreceding, -1)
    reached = counts.withColumn("_higher", F.coalesce(F.sum("_rows").over(higher), F.lit(0))).where(F.col("_higher") < n)
    cut = reached.groupBy(*by).agg(F.min("_step").alias("_cut"))
    return stepped.join(F.broadcast(cut), [*by]).where("_step >= _cut").select(*labelled.columns)


def ordered_panel(labelled: DataFrame) -> DataFrame:
    """Labelled rows with their 1-based place: latest period first, then sales descending."""
    ranked = with_global_position(
        labelled.select("client_id", "date", "sales_net", "churn"),
        [F.col("date").desc(), F.col("sales_net").desc(), F.col("client_id").asc()],
    )
    return ranked.select("position", "client_id", "date", "sales_net", "churn")


def threshold_sweep(changes: DataFrame, thresholds: list[float]) -> DataFrame:
    """Counts of churn, stay and unlabelled rows for each threshold, in one pass.

    The next observed change is computed once; every threshold is a conditional
    count over it, so the sweep costs one window and one aggregate.
    """
    nxt = changes.select(F.lead("sales_change").over(_by_client()).alias("next_change"))
    aggs = []
    for i, t in enumerate(thresholds):
        aggs += [
            F.sum((F.col("next_change") < F.lit(t)).cast("long")).alias(f"c{i}"),
            F.sum((F.col("next_change") >= F.lit(t)).cast("long")).alias(f"s{i}"),
        ]
    aggs.append(F.sum(F.col("next_change").isNull().cast("long")).alias("u"))
    totals = nxt.agg(*aggs)
    rows = [
        F.struct(
            F.lit(float(t)).alias("threshold"),
            F.coalesce(F.col(f"c{i}"), F.lit(0)).alias("n_churn"),
            F.coalesce(F.col(f"s{i}"), F.lit(0)).alias("n_stay"),
            F.coalesce(F.col("u"), F.lit(0)).alias("n_unlabelled"),
        )
        for i, t in enumerate(thresholds)
    ]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _changes_sql() -> str:
    from churnlens.functions.arithmetic import RELATIVE_CHANGE_SQL

    prev = (
        "last_value({x} IGNORE NULLS) OVER (PARTITION BY client_id ORDER BY date "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    cols = ",\n       ".join(
        f"{RELATIVE_CHANGE_SQL.format(x=src, p=prev.format(x=src))} AS {name}" for src, name in CHANGE_COLUMNS.items()
    )
    return f"SELECT *, {cols} FROM panel"


# Reference SQL (DuckDB) stages over ``panel``: changes, labels and the top-client cut.
CHANGES_SQL = f"""
SELECT * FROM ({_changes_sql()})
WHERE client_id IS NOT NULL AND date IS NOT NULL AND sales_net IS NOT NULL AND order_time IS NOT NULL
  AND n_channels IS NOT NULL AND n_branches IS NOT NULL AND n_products IS NOT NULL AND n_order IS NOT NULL
  AND payment_time IS NOT NULL AND sales_change IS NOT NULL AND order_time_change IS NOT NULL
  AND channel_change IS NOT NULL AND product_change IS NOT NULL AND order_n_change IS NOT NULL
  AND payment_time_change IS NOT NULL
"""


def labelled_sql(threshold: float = -0.5) -> str:
    return f"""
SELECT *, CAST(lead(sales_change) OVER (PARTITION BY client_id ORDER BY date) < {threshold} AS INTEGER) AS churn
FROM changes
"""


def top_sql(n: int = 10_000) -> str:
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY sales_net DESC, client_id) AS rn FROM labelled)
WHERE rn <= {n}
"""
