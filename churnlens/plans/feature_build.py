"""The feature build from raw inputs to the training and live tables.

Steps, in the order that fixes the result:

1. typed lines joined to relationship codes (``load_joined_lines``);
2. client profile over all joined lines;
3. order gaps; lines on each client's first order day drop out;
4. period features; 5. relative changes; 6. churn label;
7. top clients per period; 8. profile join, client age, last-order filter, split.

Physical shape: order lines are reduced to per client and day partial aggregates
and to distinct values per client and period before the first shuffle
(``operators.daily``).  The inner
join with the relationship rows happens at day grain: a client with k rows
has its additive day totals scaled by k, which is exactly what joining each
line k times would give.  Order gaps, periods, changes and labels then run on
rows partitioned by client.  The merged table holds at most ``n_clients`` rows
per period, so it is checkpointed once and both splits and the latest date
read that copy.  The line-grain stages (``joined``, ``gap_lines``) remain
available for the line-level reports.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators import daily, labels, lines, merge
from churnlens.session import checkpoint_dir, spread
from churnlens.settings import FeatureSettings


class FeatureBuild:
    """Lazily built stages of the feature build for one input and one setting."""

    def __init__(
        self,
        order_lines: DataFrame,
        relationships: DataFrame,
        settings: FeatureSettings | None = None,
        materialize_days: bool = False,
    ):
        """``materialize_days`` checkpoints the per-day table, for callers that read
        several stages in one query (each stage then starts from the stored days
        instead of re-reading the order lines)."""
        self.order_lines = order_lines
        self.relationships = relationships
        self.settings = settings or FeatureSettings()
        self.materialize_days = materialize_days

    @cached_property
    def codes(self) -> DataFrame:
        return lines.encode_relationship(self.relationships, self.settings.relationship_order_col)

    @cached_property
    def coded_relationships(self) -> DataFrame:
        return lines.code_relationships(self.relationships, self.codes)

    @cached_property
    def _hashed_relationships(self) -> DataFrame:
        """``coded_relationships`` for joins with lines: tasks hold these rows in a hash table and let the
        lines pass by.  Sorting the lines instead would take memory for all lines of a hot client."""
        return self.coded_relationships.hint("shuffle_hash")

    @cached_property
    def typed_lines(self) -> DataFrame:
        typed = lines.parse_dates(self.order_lines).where(
            F.col("date_order").isNotNull() & F.col("client_id").isNotNull()
        )
        return typed.select(*lines.LINE_COLUMNS)

    @cached_property
    def joined(self) -> DataFrame:
        """Line grain: each typed line once per matching relationship row."""
        return lines.join_relationships(self.typed_lines, self._hashed_relationships).select(
            *lines.LINE_COLUMNS, "quali_relation"
        )

    @cached_property
    def gap_lines(self) -> DataFrame:
        """Line grain: joined lines with their order gap, first order days removed.

        The gaps come from the per-day rows, and lines meet them by client and day
        before the relationship join, so that no step gathers a client's lines.
        """
        gaps = lines.order_gaps(self.order_days.select("client_id", "date_order"))
        gapped = lines.join_order_gaps(self.typed_lines, gaps)
        return lines.join_relationships(gapped, self._hashed_relationships).select(
            *lines.LINE_COLUMNS, "quali_relation", "order_time"
        )

    @cached_property
    def relation_rows(self) -> DataFrame:
        """Per client the number ``_k`` of its relationship rows."""
        known = self.relationships.where(F.col("client_id").isNotNull())
        return known.groupBy("client_id").agg(F.count(F.lit(1)).alias("_k"))

    @cached_property
    def client_codes(self) -> DataFrame:
        """Per client its smallest relationship code."""
        known = self.coded_relationships.where(F.col("client_id").isNotNull())
        return known.groupBy("client_id").agg(F.min("quali_relation").alias("quali_relation"))

    def _of_joined_lines(self, per_day: DataFrame) -> DataFrame:
        joined = spread(per_day, "client_id").join(self.relation_rows, "client_id", "inner")
        return daily.with_multiplicity(joined, "_k").drop("_k")

    @cached_property
    def order_days(self) -> DataFrame:
        """Per client and order day totals of the joined lines, without distinct counts."""
        return self.days if self.materialize_days else self._of_joined_lines(daily.day_totals(self.typed_lines))

    @cached_property
    def days(self) -> DataFrame:
        """Per client and order day aggregates of the joined lines."""
        values = daily.line_values(self.typed_lines)
        per_day = daily.with_value_counts(daily.day_totals(self.typed_lines), values, self.settings.period)
        days = self._of_joined_lines(per_day)
        if self.materialize_days:
            checkpoint_dir(self.order_lines.sparkSession)
            days = days.checkpoint(eager=True)
        return days

    @cached_property
    def profile(self) -> DataFrame:
        return daily.day_profile(self.order_days).join(self.client_codes, "client_id").select(
            "client_id", "quali_relation", "date_order_first", "date_order_last"
        )

    # The main chain carries each client's first and last order day along with
    # its period rows (``_SPAN``), so the profile join needs no second read of
    # the order lines; the public stages drop those columns.
    _SPAN = ["date_order_first", "date_order_last"]

    @cached_property
    def _panel_span(self) -> DataFrame:
        return daily.periods_from_days(self.days, self.settings.period, keep_span=True)

    @cached_property
    def labelled_with_span(self) -> DataFrame:
        """Labelled periods of every client, with its first and last order day: all that later stages need of the lines."""
        return labels.label_churn(labels.period_changes(self._panel_span), self.settings.churn_threshold)

    @cached_property
    def _top_span(self) -> DataFrame:
        return labels.top_clients(self.labelled_with_span, self.settings.n_clients)

    @cached_property
    def panel(self) -> DataFrame:
        return self._panel_span.drop(*self._SPAN)

    @cached_property
    def changes(self) -> DataFrame:
        return labels.period_changes(self._panel_span).drop(*self._SPAN)

    @cached_property
    def labelled(self) -> DataFrame:
        return self.labelled_with_span.drop(*self._SPAN)

    @cached_property
    def top(self) -> DataFrame:
        return self._top_span.drop(*self._SPAN)

    @cached_property
    def with_profile(self) -> DataFrame:
        """Top-client rows with relationship code and first and last order day."""
        top = self._top_span
        cols = [c for c in top.columns if c not in self._SPAN]
        return top.join(self.client_codes, "client_id", "inner").select(*cols, "quali_relation", *self._SPAN)

    @cached_property
    def merged(self) -> DataFrame:
        """Checkpointed: at most ``n_clients`` rows per period, read by both splits."""
        checkpoint_dir(self.order_lines.sparkSession)
        return merge.last_order_filter(self.with_profile, self.settings.last_order_days).checkpoint(eager=True)

    @cached_property
    def training(self) -> DataFrame:
        return merge.training_split(self.merged)

    @cached_property
    def live(self) -> DataFrame:
        return merge.live_split(self.merged)

    def combined(self) -> DataFrame:
        """Training rows (split 'training') and live rows (split 'live', churn null) in one table."""
        train = self.training.withColumn("split", F.lit("training"))
        live = self.live.withColumn("churn", F.lit(None).cast("int")).withColumn("split", F.lit("live"))
        return train.unionByName(live.select(*train.columns))
