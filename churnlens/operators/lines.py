"""Line-level steps: date parsing, relationship codes, joins and order gaps.

Skew: one client may own a large share of all lines.  Line-level work here is
either map-only (parsing, filters) or keyed by more than the client alone
(``client_id, date_order``), and per-client windows run on distinct order days,
never on raw lines, so no task holds a hot client's lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.arithmetic import EXACT_SUM_SQL, exact_sum
from churnlens.functions.dates import parse_day
from churnlens.functions.ranking import with_global_position

LINE_COLUMNS = [
    "client_id",
    "date_order",
    "date_invoice",
    "product_id",
    "branch_id",
    "order_channel",
    "sales_net",
]


def parse_dates(lines: DataFrame) -> DataFrame:
    """Order and invoice day texts to dates; unreadable text becomes null."""
    return lines.withColumns(
        {
            "date_order": parse_day("date_order", lines.schema["date_order"].dataType),
            "date_invoice": parse_day("date_invoice", lines.schema["date_invoice"].dataType),
        }
    )


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Rows with a value in every column; NaN is a value, unlike ``na.drop``."""
    if not df.columns:
        return df
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in df.columns]))


def encode_relationship(relationships: DataFrame, order_col: str = "client_id") -> DataFrame:
    """Dictionary of relationship labels to codes 0, 1, 2, ...

    Codes follow the smallest non-null ``order_col`` carrying each label, ties by
    label in code-point order; labels seen only with a null ``order_col`` come
    last, by label.  Labels compare exactly; a null label gets no code.
    """
    labels = (
        relationships.where(F.col("quali_relation").isNotNull())
        .groupBy("quali_relation")
        .agg(F.min(order_col).alias("_first_seen"))
    )
    ranked = with_global_position(
        labels,
        [F.col("_first_seen").asc_nulls_last(), F.col("quali_relation").asc()],
        name="_position",
    )
    return ranked.select("quali_relation", (F.col("_position") - 1).cast("int").alias("code"))


def code_relationships(relationships: DataFrame, codes: DataFrame) -> DataFrame:
    """Relationship rows with the label replaced by its code (null label, null code)."""
    return (
        relationships.join(codes, "quali_relation", "left")
        .select("client_id", F.col("code").alias("quali_relation"))
    )


def join_relationships(lines: DataFrame, relationships: DataFrame) -> DataFrame:
    """Inner equi-join on ``client_id``: each line once per matching relationship row.

    Null keys never match.  A hot client's lines are split across tasks by
    adaptive execution's skew-join handling; the relationship side is broadcast
    by adaptive execution only when its measured size allows.
    """
    return lines.join(relationships.where(F.col("client_id").isNotNull()), "client_id", "inner")


def load_joined_lines(lines: DataFrame, relationships: DataFrame, order_col: str = "client_id") -> DataFrame:
    """Typed lines with a readable order day and the relationship code attached."""
    codes = encode_relationship(relationships, order_col)
    coded = code_relationships(relationships, codes)
    typed = parse_dates(lines).where(F.col("date_order").isNotNull()).select(*LINE_COLUMNS)
    return join_relationships(typed, coded).select(*LINE_COLUMNS, "quali_relation")


def channel_category(joined: DataFrame) -> DataFrame:
    """Lines per order channel, exactly as stored; null is a category of its own."""
    return joined.groupBy("order_channel").agg(F.count(F.lit(1)).alias("n_lines"))


def channel_category_weighted(typed: DataFrame, relationship_rows: DataFrame) -> DataFrame:
    """``channel_category`` without joining lines: lines are counted per client and
    channel first (partially, before the shuffle), then weighted by the client's
    number of relationship rows ``_k`` (``relationship_rows``: client_id, _k)."""
    per_client = typed.groupBy("client_id", "order_channel").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_client.join(relationship_rows, "client_id", "inner")
        .groupBy("order_channel")
        .agg(F.sum(F.col("_n") * F.col("_k")).cast("long").alias("n_lines"))
    )


def distinct_order_days(joined: DataFrame) -> DataFrame:
    """One row per client and order day."""
    return joined.select("client_id", "date_order").distinct()


def order_gaps(days: DataFrame) -> DataFrame:
    """Days since the client's previous distinct order day; the first day gives no row."""
    w = Window.partitionBy("client_id").orderBy("date_order")
    return (
        days.withColumn("order_time", F.datediff("date_order", F.lag("date_order").over(w)).cast("long"))
        .where(F.col("order_time").isNotNull())
        .select("client_id", "date_order", "order_time")
    )


def join_order_gaps(lines: DataFrame, gaps: DataFrame) -> DataFrame:
    """Each typed line with its order gap; lines on a client's first order day drop out.

    The join is keyed by client and day, so a hot client's lines spread over as
    many partitions as it has order days.
    """
    return lines.join(gaps, ["client_id", "date_order"], "inner").select(*LINE_COLUMNS, "order_time")


def client_profile(joined: DataFrame) -> DataFrame:
    """Per client: smallest relationship code, first and last order day (all joined lines)."""
    return joined.groupBy("client_id").agg(
        F.min("quali_relation").alias("quali_relation"),
        F.min("date_order").alias("date_order_first"),
        F.max("date_order").alias("date_order_last"),
    )


def unmatched_clients(lines: DataFrame, relationships: DataFrame) -> DataFrame:
    """Ordering clients without a relationship row, with their line count and exact sales.

    Lines are aggregated per client (partially, before the shuffle) and only the
    per-client totals meet the relationship keys.
    """
    per_client = (
        lines.where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(F.count(F.lit(1)).alias("n_lines"), exact_sum("sales_net").alias("sales_net"))
    )
    known = relationships.where(F.col("client_id").isNotNull()).select("client_id")
    return per_client.join(known, "client_id", "left_anti")


# Reference SQL (DuckDB) for the line-level steps, used by the tests.  Each body is
# one stage of a WITH chain over the tables order_lines and client_relations.
PARSED_LINES_SQL = """
SELECT client_id,
       CASE WHEN regexp_full_match(date_order, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN CAST(try_strptime(date_order, '%Y-%m-%d') AS DATE) END AS date_order,
       CASE WHEN regexp_full_match(date_invoice, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN CAST(try_strptime(date_invoice, '%Y-%m-%d') AS DATE) END AS date_invoice,
       product_id, branch_id, order_channel, sales_net, ingested_at
FROM order_lines
"""

RELATIONSHIP_CODES_SQL = """
SELECT quali_relation,
       CAST(row_number() OVER (ORDER BY first_seen ASC NULLS LAST, quali_relation) - 1 AS INTEGER) AS code
FROM (SELECT quali_relation, min(client_id) AS first_seen
      FROM client_relations WHERE quali_relation IS NOT NULL GROUP BY quali_relation)
"""

JOINED_LINES_SQL = """
SELECT l.client_id, l.date_order, l.date_invoice, l.product_id, l.branch_id, l.order_channel,
       l.sales_net, c.code AS quali_relation
FROM parsed_lines l
JOIN client_relations r ON l.client_id = r.client_id
LEFT JOIN relationship_codes c ON r.quali_relation = c.quali_relation
WHERE l.date_order IS NOT NULL
"""

ORDER_GAPS_SQL = """
SELECT client_id, date_order,
       CAST(date_order - lag(date_order) OVER (PARTITION BY client_id ORDER BY date_order) AS BIGINT) AS order_time
FROM (SELECT DISTINCT client_id, date_order FROM joined_lines)
QUALIFY order_time IS NOT NULL
"""

GAP_LINES_SQL = """
SELECT j.client_id, j.date_order, j.date_invoice, j.product_id, j.branch_id, j.order_channel,
       j.sales_net, j.quali_relation, g.order_time
FROM joined_lines j JOIN order_gaps g ON j.client_id = g.client_id AND j.date_order = g.date_order
"""

CLIENT_PROFILE_SQL = """
SELECT client_id, min(quali_relation) AS quali_relation,
       min(date_order) AS date_order_first, max(date_order) AS date_order_last
FROM joined_lines GROUP BY client_id
"""

LINE_STAGES_SQL = [
    ("parsed_lines", PARSED_LINES_SQL),
    ("relationship_codes", RELATIONSHIP_CODES_SQL),
    ("joined_lines", JOINED_LINES_SQL),
    ("order_gaps", ORDER_GAPS_SQL),
    ("gap_lines", GAP_LINES_SQL),
    ("client_profile", CLIENT_PROFILE_SQL),
]

UNMATCHED_CLIENTS_SQL = f"""
SELECT client_id, count(*) AS n_lines, {EXACT_SUM_SQL.format(c="sales_net")} AS sales_net
FROM order_lines
WHERE client_id IS NOT NULL
  AND client_id NOT IN (SELECT client_id FROM client_relations WHERE client_id IS NOT NULL)
GROUP BY client_id
"""
