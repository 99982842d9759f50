"""Runnable feature-build reports over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding
``order_lines.parquet`` and ``client_relations.parquet`` (and ``run_log.parquet``
where used) and returns a lazy ``DataFrame``.  They share one ``FeatureBuild``
per call, so a report runs only the stages it needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import daily, fall_sources, labels, lines, merge, monitoring, panel, retention, validation
from churnlens.plans.feature_build import FeatureBuild
from churnlens.plans.point_in_time import PointInTimeBuild
from churnlens.plans.refresh import changed_rows, refresh_state, state_tables, store_state
from churnlens.session import fresh_dir
from churnlens.settings import FeatureSettings
from churnlens.sources import sinks
from churnlens.sources.readers import InputTables


def feature_build(spark: SparkSession, data_dir: str, settings: FeatureSettings | None = None) -> FeatureBuild:
    tables = InputTables(spark, data_dir)
    return FeatureBuild(tables.order_lines(), tables.relationships(), settings)


def point_in_time_build(spark: SparkSession, data_dir: str) -> PointInTimeBuild:
    tables = InputTables(spark, data_dir)
    return PointInTimeBuild(tables.order_lines(), tables.relationships())


# Raw input and line-level steps.


def scan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines as delivered, after the required-column check."""
    return InputTables(spark, data_dir).order_lines()


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with both day texts read as dates (unreadable text: null)."""
    return lines.parse_dates(InputTables(spark, data_dir).order_lines()).select(
        "client_id", "date_order", "date_invoice", "product_id", "branch_id", "order_channel", "sales_net",
        "ingested_at",
    )


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with a value in every column."""
    return lines.drop_null_rows(InputTables(spark, data_dir).order_lines())


def validate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with a problem and the first one found, stored in a table of their own."""
    report = validation.validate_order_lines(InputTables(spark, data_dir).order_lines())
    return spark.read.schema(report.schema).parquet(sinks.write_table(report, fresh_dir(spark, "quarantine")))


def validate_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relationship client ids with several rows, a null id or a null label."""
    return validation.validate_relationships(InputTables(spark, data_dir).relationships())


def encode_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relationship label dictionary: label and its integer code."""
    return lines.encode_relationship(InputTables(spark, data_dir).relationships())


def join_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order lines with the relationship label text attached (inner join)."""
    tables = InputTables(spark, data_dir)
    return lines.join_relationships(tables.order_lines(), tables.relationships())


def load_joined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines with a readable order day and the relationship code."""
    return feature_build(spark, data_dir).joined


def channel_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined lines per order channel as stored."""
    build = feature_build(spark, data_dir)
    return lines.channel_category_weighted(build.typed_lines, build.relation_rows)


def distinct_order_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client order days, taken from the per-day aggregates (one row per client and day)."""
    return feature_build(spark, data_dir).order_days.select("client_id", "date_order")


def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.order_gaps(distinct_order_days(spark, data_dir))


def join_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_build(spark, data_dir).gap_lines


def client_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_build(spark, data_dir).profile


def unmatched_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordering clients with no relationship row, whose lines the inner join drops."""
    tables = InputTables(spark, data_dir)
    return lines.unmatched_clients(tables.order_lines(), tables.relationships())


# Period features.


# The single-feature reports read the panel, which is built from per-day partial
# aggregates; ``panel`` offers the same features straight from lines with gaps.


def period_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.period_line_counts(feature_build(spark, data_dir).order_days)


def period_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_build(spark, data_dir).panel.select("client_id", "date", "sales_net")


def period_mean_order_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_build(spark, data_dir).panel.select("client_id", "date", "order_time")


def period_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_build(spark, data_dir).panel.select(
        "client_id", "date", "n_channels", "n_branches", "n_products", "n_order"
    )


def period_mean_invoice_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_build(spark, data_dir).panel.select("client_id", "date", "payment_time")


def period_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_build(spark, data_dir).panel


def monthly_period_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_build(spark, data_dir, FeatureSettings(period="1mo")).panel


def weekly_period_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_build(spark, data_dir, FeatureSettings(period="1w")).panel


def approx_period_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct products and branches per client and quarter."""
    build = feature_build(spark, data_dir)
    return daily.approx_distinct_counts(build.typed_lines, lines.order_gaps(build.order_days.select("client_id", "date_order")))


# Changes, labels, ranking.


def period_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_build(spark, data_dir).changes


def churn_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_build(spark, data_dir).labelled


def sales_fall_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which clients' sales fell by more than half in their next active quarter."""
    return feature_build(spark, data_dir).labelled.select("client_id", "date", "sales_net", "sales_change", "churn")


def top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_build(spark, data_dir).top


def ordered_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.ordered_panel(feature_build(spark, data_dir).labelled)


THRESHOLDS = [-0.3, -0.5, -0.7, -0.9]


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.threshold_sweep(feature_build(spark, data_dir).changes, THRESHOLDS)


def churn_rate_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.churn_rate_by_period(feature_build(spark, data_dir).labelled)


def approx_sales_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.approx_sales_change_quantiles(feature_build(spark, data_dir).changes)


# Merge and split.


def join_client_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_build(spark, data_dir).with_profile


def client_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.add_client_age(feature_build(spark, data_dir).with_profile).select("client_id", "date", "client_age")


def last_order_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_build(spark, data_dir).merged


def training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_build(spark, data_dir).training


def live_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_build(spark, data_dir).live


def training_without_last_order_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_build(spark, data_dir, FeatureSettings(last_order_days=None)).training


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 model features of the training table, in model order."""
    return feature_build(spark, data_dir).training.select(*merge.FEATURE_COLUMNS)


def training_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct training dates with their 0-based position."""
    from churnlens.ml.backtest import training_periods as periods_of

    return periods_of(feature_build(spark, data_dir).training)


def feature_drift_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period: profile of each model feature in the training and the live rows."""
    build = feature_build(spark, data_dir)
    return monitoring.feature_drift_by_period(build.training, build.live, merge.FEATURE_COLUMNS)


def churn_rate_by_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    build = feature_build(spark, data_dir)
    return monitoring.churn_rate_by_relationship(build.training, build.codes)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at each stage of the feature build.

    The per-day table is stored once and every later stage is counted from it;
    joined lines and lines after the first order day are sums of its line
    counts, which already include the relationship multiplicity.
    """
    tables = InputTables(spark, data_dir)
    build = FeatureBuild(tables.order_lines(), tables.relationships(), materialize_days=True)
    churn = F.col("churn")
    line_sums = [
        ("joined_lines", build.days.agg(F.coalesce(F.sum("n_lines"), F.lit(0)).cast("long").alias("n"))),
        (
            "lines_after_first_day",
            daily.period_line_counts(build.days).agg(F.coalesce(F.sum("n_lines"), F.lit(0)).cast("long").alias("n")),
        ),
    ]
    counted = monitoring.row_counts(
        [
            ("raw_lines", build.order_lines),
            ("profiles", build.profile),
            ("panel", build.panel),
            ("with_changes", build.changes),
            ("label_1", build.labelled.where(churn == 1)),
            ("label_0", build.labelled.where(churn == 0)),
            ("label_null", build.labelled.where(churn.isNull())),
            ("top_clients", build.top),
            ("after_last_order_filter", build.merged),
            ("training", build.training),
            ("training_churn", build.training.where(churn == 1)),
            ("training_periods", build.training.select("date").distinct()),
            ("live", build.live),
        ]
    )
    for name, total in line_sums:
        counted = counted.unionByName(total.select(F.lit(name).alias("stage"), "n"))
    return counted


def point_in_time_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training and live tables of a run at each past quarter end, from the lines known then."""
    return point_in_time_build(spark, data_dir).tables


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the clients who first ordered in a quarter, how many still order in later ones."""
    return retention.cohort_retention(lines.parse_dates(InputTables(spark, data_dir).order_lines()))


def sales_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quarter's change in total sales by the clients behind it."""
    return retention.sales_bridge(lines.parse_dates(InputTables(spark, data_dir).order_lines()))


def order_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients who have been silent for long by their own habit."""
    return retention.order_silence(lines.parse_dates(InputTables(spark, data_dir).order_lines()))


def sales_fall_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products, branches and order channels that lost the sales of churning clients."""
    build = feature_build(spark, data_dir)
    gaps = lines.order_gaps(build.order_days.select("client_id", "date_order"))
    return fall_sources.sales_fall_sources(build.typed_lines, gaps, build.relation_rows, build.labelled)


# Stored feature tables.


def _store_and_read(spark: SparkSession, build: FeatureBuild, name: str) -> DataFrame:
    folder = fresh_dir(spark, name)
    train_path, live_path = sinks.write_feature_tables(build.training, build.live, folder)
    training = spark.read.parquet(train_path).select(*merge.MERGED_COLUMNS)
    live = spark.read.parquet(live_path).select(*merge.LIVE_COLUMNS)
    return training.withColumn("split", F.lit("training")).unionByName(
        live.withColumn("churn", F.lit(None).cast("int")).withColumn("split", F.lit("live"))
    )


def build_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and live tables under the default settings, stored as Parquet and read back."""
    return _store_and_read(spark, feature_build(spark, data_dir), "feature-tables")


def monthly_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``build_feature_tables`` with one-month periods."""
    return _store_and_read(spark, feature_build(spark, data_dir, FeatureSettings(period="1mo")), "feature-tables-monthly")


def write_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store training and live tables, then return the training table read back by its name."""
    build = feature_build(spark, data_dir)
    sinks.write_feature_tables(build.training, build.live, fresh_dir(spark, "feature-tables"), ("churn_training", "churn_live"))
    return spark.table("churn_training").select(*merge.MERGED_COLUMNS)


def reuse_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature tables from the store when built before with the same settings and inputs."""
    from churnlens.plans.job import cached_feature_tables
    from churnlens.session import shared_root

    tables = InputTables(spark, data_dir)
    training, live, _ = cached_feature_tables(
        tables.order_lines(), tables.relationships(), FeatureSettings(), f"{shared_root(spark)}/feature-store"
    )
    return training.withColumn("split", F.lit("training")).unionByName(
        live.withColumn("churn", F.lit(None).cast("int")).withColumn("split", F.lit("live"))
    )


REFRESHED_SINCE = dt.datetime(2023, 8, 1, tzinfo=dt.timezone.utc)


def refresh_feature_tables(spark: SparkSession, data_dir: str, since: dt.datetime = REFRESHED_SINCE) -> DataFrame:
    """What the order lines that arrived from ``since`` on add to, change in and remove from the stored feature tables."""
    tables, folder = InputTables(spark, data_dir), fresh_dir(spark, "refreshed-features")
    store_state(tables.order_lines(), tables.relationships(), since, folder)
    earlier, refreshed = refresh_state(tables.order_lines(), tables.relationships(), folder)
    return changed_rows(state_tables(spark, earlier), state_tables(spark, refreshed))


# Reference SQL (DuckDB) of the reports above, over views order_lines and
# client_relations; the tests compare each report with it.
def _stages(period: str = "3mo", last_order_days: int | None = 90, n_clients: int = 10_000):
    return lines.LINE_STAGES_SQL + [
        ("panel", panel.panel_sql(period)),
        ("changes", labels.CHANGES_SQL),
        ("labelled", labels.labelled_sql(-0.5)),
        ("top", labels.top_sql(n_clients)),
        ("merged", merge.merged_sql(last_order_days)),
        ("training", merge.TRAINING_SQL),
        ("live", merge.LIVE_SQL),
    ]


def _q(final: str, **kw) -> str:
    from churnlens.functions.sqlchain import with_stages

    return with_stages(_stages(**kw), final)


_SPLIT_UNION = (
    "SELECT *, 'training' AS split FROM training UNION ALL "
    "SELECT date, client_id, sales_net, order_time, n_channels, n_branches, n_products, n_order, payment_time, "
    "sales_change, order_time_change, channel_change, product_change, order_n_change, payment_time_change, "
    "CAST(NULL AS INTEGER) AS churn, quali_relation, client_age, 'live' AS split FROM live"
)
_STAGES_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS stage, count(*) AS n FROM {src}"
    for name, src in [
        ("raw_lines", "order_lines"),
        ("joined_lines", "joined_lines"),
        ("profiles", "client_profile"),
        ("lines_after_first_day", "gap_lines"),
        ("panel", "panel"),
        ("with_changes", "changes"),
        ("label_1", "labelled WHERE churn = 1"),
        ("label_0", "labelled WHERE churn = 0"),
        ("label_null", "labelled WHERE churn IS NULL"),
        ("top_clients", "top"),
        ("after_last_order_filter", "merged"),
        ("training", "training"),
        ("training_churn", "training WHERE churn = 1"),
        ("training_periods", "(SELECT DISTINCT date FROM training)"),
        ("live", "live"),
    ]
)



def _refresh_sql(since: dt.datetime) -> str:
    """Both full builds, compared row by row."""
    key = ["client_id", "date"]
    columns = ["split", *[c for c in merge.MERGED_COLUMNS if c not in key]]
    earlier = _q(_SPLIT_UNION).replace("FROM order_lines", f"FROM (SELECT * FROM order_lines WHERE ingested_at < TIMESTAMPTZ '{since.isoformat()}')")
    shown = ", ".join(f"CASE WHEN b.split IS NULL THEN a.{c} ELSE b.{c} END AS {c}" for c in columns)
    differ = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in columns)
    return (
        f"WITH a AS ({earlier}), b AS ({_q(_SPLIT_UNION)}) SELECT CASE WHEN a.split IS NULL THEN 'added' WHEN b.split IS NULL THEN 'removed' ELSE 'changed' END AS change, "
        f"client_id, date, {shown} FROM a FULL JOIN b USING (client_id, date) WHERE {differ}"
    )


REFERENCE_SQL = {
    "refresh_feature_tables": _refresh_sql(REFRESHED_SINCE),
    "sales_fall_sources": _q(fall_sources.SALES_FALL_SOURCES_SQL),
    "cohort_retention": retention.COHORT_RETENTION_SQL,
    "sales_bridge": retention.SALES_BRIDGE_SQL,
    "order_silence": retention.ORDER_SILENCE_SQL,
    "scan_transactions": "SELECT * FROM order_lines",
    "parse_dates": lines.PARSED_LINES_SQL,
    "drop_null_rows": "SELECT * FROM order_lines WHERE "
    + " AND ".join(
        f"{c} IS NOT NULL"
        for c in ["client_id", "date_order", "date_invoice", "product_id", "branch_id", "order_channel", "sales_net",
                  "ingested_at"]
    ),
    "validate_order_lines": validation.VALIDATE_ORDER_LINES_SQL,
    "validate_relationships": validation.VALIDATE_RELATIONSHIPS_SQL,
    "encode_relationship": lines.RELATIONSHIP_CODES_SQL,
    "join_relationships": "SELECT l.*, r.quali_relation FROM order_lines l JOIN client_relations r "
    "ON l.client_id = r.client_id",
    "load_joined_lines": _q("SELECT * FROM joined_lines"),
    "channel_category": _q("SELECT order_channel, count(*) AS n_lines FROM joined_lines GROUP BY ALL"),
    "distinct_order_days": _q("SELECT DISTINCT client_id, date_order FROM joined_lines"),
    "order_gaps": _q("SELECT * FROM order_gaps"),
    "join_order_gaps": _q("SELECT * FROM gap_lines"),
    "client_profile": _q("SELECT * FROM client_profile"),
    "unmatched_clients": lines.UNMATCHED_CLIENTS_SQL,
    "period_buckets": _q(panel.PERIOD_BUCKETS_SQL),
    "period_sales": _q("SELECT client_id, date, sales_net FROM panel"),
    "period_mean_order_gap": _q("SELECT client_id, date, order_time FROM panel"),
    "period_distinct_counts": _q("SELECT client_id, date, n_channels, n_branches, n_products, n_order FROM panel"),
    "period_mean_invoice_lag": _q("SELECT client_id, date, payment_time FROM panel"),
    "period_features": _q("SELECT * FROM panel"),
    "monthly_period_features": _q("SELECT * FROM panel", period="1mo"),
    "weekly_period_features": _q("SELECT * FROM panel", period="1w"),
    "period_changes": _q("SELECT * FROM changes"),
    "churn_label": _q("SELECT * FROM labelled"),
    "sales_fall_labels": _q("SELECT client_id, date, sales_net, sales_change, churn FROM labelled"),
    "top_clients": _q("SELECT * FROM top"),
    "ordered_panel": _q(
        "SELECT row_number() OVER (ORDER BY date DESC, sales_net DESC, client_id) AS position, "
        "client_id, date, sales_net, churn FROM labelled"
    ),
    "threshold_sweep": _q(
        "SELECT t AS threshold, count(*) FILTER (WHERE nx < t) AS n_churn, "
        "count(*) FILTER (WHERE nx >= t) AS n_stay, count(*) FILTER (WHERE nx IS NULL) AS n_unlabelled "
        "FROM (SELECT lead(sales_change) OVER (PARTITION BY client_id ORDER BY date) AS nx FROM changes), "
        "(VALUES (-0.3), (-0.5), (-0.7), (-0.9)) v(t) GROUP BY t"
    ),
    "churn_rate_by_period": _q(
        "SELECT date, count(*) AS n_rows, count(*) FILTER (WHERE churn = 1) AS n_churn, "
        "count(*) FILTER (WHERE churn = 0) AS n_stay, count(*) FILTER (WHERE churn IS NULL) AS n_unlabelled, "
        "CASE WHEN count(churn) > 0 THEN count(*) FILTER (WHERE churn = 1) / count(churn) END AS churn_rate "
        "FROM labelled GROUP BY date"
    ),
    "join_client_profile": _q(
        "SELECT t.*, p.quali_relation, p.date_order_first, p.date_order_last FROM top t "
        "JOIN client_profile p ON t.client_id = p.client_id"
    ),
    "client_age": _q(
        "SELECT t.client_id, t.date, CAST(t.date - p.date_order_first AS BIGINT) AS client_age FROM top t "
        "JOIN client_profile p ON t.client_id = p.client_id"
    ),
    "last_order_filter": _q("SELECT * FROM merged"),
    "training_split": _q("SELECT * FROM training"),
    "live_split": _q("SELECT * FROM live"),
    "training_without_last_order_filter": _q("SELECT * FROM training", last_order_days=None),
    "project_columns": _q("SELECT " + ", ".join(merge.FEATURE_COLUMNS) + " FROM training"),
    "training_periods": _q(
        "SELECT CAST(row_number() OVER (ORDER BY date) - 1 AS INTEGER) AS idx, date "
        "FROM (SELECT DISTINCT date FROM training)"
    ),
    "churn_rate_by_relationship": _q(
        "SELECT t.quali_relation, c.quali_relation AS label, count(*) AS n_rows, "
        "count(*) FILTER (WHERE churn = 1) AS n_churn, count(*) FILTER (WHERE churn = 1) / count(*) AS churn_rate "
        "FROM training t LEFT JOIN relationship_codes c ON t.quali_relation = c.code GROUP BY ALL"
    ),
    "stage_row_counts": _q(_STAGES_COUNTS),
    "feature_drift_by_period": _q(monitoring.feature_drift_sql(merge.FEATURE_COLUMNS)),
    "build_feature_tables": _q(_SPLIT_UNION),
    "monthly_feature_tables": _q(_SPLIT_UNION, period="1mo"),
    "write_feature_tables": _q("SELECT * FROM training"),
    "reuse_feature_tables": _q(_SPLIT_UNION),
}
