"""Client profile join, client age, the last-order filter and the train/live split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.labels import CHANGE_COLUMNS
from churnlens.operators.lines import drop_null_rows
from churnlens.operators.panel import PANEL_FEATURES

# Column order of the merged feature table.
MERGED_COLUMNS = (
    ["date", "client_id"] + PANEL_FEATURES + list(CHANGE_COLUMNS.values()) + ["churn", "quali_relation", "client_age"]
)
# The 15 model features, in the order the model sees them.
FEATURE_COLUMNS = PANEL_FEATURES + list(CHANGE_COLUMNS.values()) + ["quali_relation", "client_age"]
LIVE_COLUMNS = [c for c in MERGED_COLUMNS if c != "churn"]


def join_client_profile(top: DataFrame, profile: DataFrame) -> DataFrame:
    """Inner join of period rows with the client profile on ``client_id``."""
    return top.join(profile, "client_id", "inner")


def add_client_age(merged: DataFrame) -> DataFrame:
    """Days from the client's first order day to the period end."""
    return merged.withColumn("client_age", F.datediff("date", "date_order_first").cast("long"))


def last_order_filter(merged: DataFrame, last_order_days: int | None = 90, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep rows whose client's last order is fewer than ``last_order_days`` after ``date``.

    A last order before the period end always passes.  ``None`` keeps every row.
    Output columns are those of ``keep`` and ``MERGED_COLUMNS``.
    """
    aged = add_client_age(merged)
    if last_order_days is not None:
        aged = aged.where(F.datediff("date_order_last", "date") < F.lit(last_order_days))
    return aged.select(*keep, *MERGED_COLUMNS)


def latest_date(merged: DataFrame) -> F.Column:
    """The latest ``date`` as a scalar subquery, evaluated once and shared by all tasks."""
    return merged.agg(F.max("date")).scalar()


def training_split(merged: DataFrame) -> DataFrame:
    """Complete rows dated before the latest period; NaN and infinities are values."""
    return drop_null_rows(merged.where(F.col("date") < latest_date(merged)))


def live_split(merged: DataFrame) -> DataFrame:
    """Rows of the latest period without the label; nulls are kept."""
    return merged.where(F.col("date") == latest_date(merged)).select(*LIVE_COLUMNS)


# Reference SQL (DuckDB) stages: profile join with age and last-order filter, then the split.
def merged_sql(last_order_days: int | None = 90) -> str:
    cols = ", ".join(MERGED_COLUMNS)
    keep = f"WHERE date_order_last - date < {last_order_days}" if last_order_days is not None else ""
    return f"""
SELECT {cols} FROM (
  SELECT t.*, p.quali_relation, p.date_order_first, p.date_order_last,
         CAST(t.date - p.date_order_first AS BIGINT) AS client_age
  FROM top t JOIN client_profile p ON t.client_id = p.client_id) {keep}
"""


TRAINING_SQL = "SELECT * FROM merged WHERE date < (SELECT max(date) FROM merged) AND " + " AND ".join(
    f"{c} IS NOT NULL" for c in MERGED_COLUMNS
)
LIVE_SQL = "SELECT * EXCLUDE (churn) FROM merged WHERE date = (SELECT max(date) FROM merged)"
