"""Input checks: quarantine reports for order lines and relationship rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.dates import day_text_problem

PROBLEMS = ["missing client_id", "missing date_order", "bad date_order", "bad date_invoice"]
# Problems that keep a line out of every feature; a bad invoice day only nulls that day.
EXCLUDING_PROBLEMS = PROBLEMS[:3]


def line_problem(lines: DataFrame) -> F.Column:
    """The first problem of a stored order line, or null when it has none."""
    return (
        F.when(F.col("client_id").isNull(), F.lit(PROBLEMS[0]))
        .when(F.col("date_order").isNull(), F.lit(PROBLEMS[1]))
        .when(day_text_problem("date_order"), F.lit(PROBLEMS[2]))
        .when(day_text_problem("date_invoice"), F.lit(PROBLEMS[3]))
    )


def validate_order_lines(lines: DataFrame) -> DataFrame:
    """Stored lines that have a problem, with all their columns and the first problem."""
    return lines.withColumn("problem", line_problem(lines)).where(F.col("problem").isNotNull())


def validate_relationships(relationships: DataFrame) -> DataFrame:
    """Client ids with several rows, a null id or a null label (null ids form one group)."""
    return (
        relationships.groupBy("client_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("quali_relation").alias("n_labels"),
            F.max(F.col("quali_relation").isNull()).alias("null_label"),
        )
        .where((F.col("n_rows") > 1) | F.col("client_id").isNull() | F.col("null_label"))
    )


_BAD_DAY_SQL = (
    "({c} IS NOT NULL AND (NOT regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
    "OR try_strptime({c}, '%Y-%m-%d') IS NULL))"
)

# Reference SQL (DuckDB) for the quarantine reports.
VALIDATE_ORDER_LINES_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN client_id IS NULL THEN 'missing client_id'
                 WHEN date_order IS NULL THEN 'missing date_order'
                 WHEN {_BAD_DAY_SQL.format(c="date_order")} THEN 'bad date_order'
                 WHEN {_BAD_DAY_SQL.format(c="date_invoice")} THEN 'bad date_invoice' END AS problem
  FROM order_lines)
WHERE problem IS NOT NULL
"""

VALIDATE_RELATIONSHIPS_SQL = """
SELECT client_id, count(*) AS n_rows, count(DISTINCT quali_relation) AS n_labels,
       bool_or(quali_relation IS NULL) AS null_label
FROM client_relations GROUP BY client_id
HAVING count(*) > 1 OR client_id IS NULL OR bool_or(quali_relation IS NULL)
"""
