"""Streaming jobs for forum events. Late events are never dropped, and correct previously written results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.clock import to_utc_date, format_timestamp, interval_start
from footfall.functions.text import composite_key
from footfall.operators import cells, forum, journeys, sessions
from footfall.operators.decode import (
    ANONYMOUS_USER_ID,
    EVENT_ORDER,
    forum_events,
    is_registration,
    is_view,
    viewer,
)
from footfall.sinks.tables import AggregateTable, KeyedTable, UpsertTable
from footfall.streaming.job import PREVIEW_ROWS, ForumJob, StatefulJob, RunningTotalsJob


def _get_latest_totals(table: AggregateTable, written_df: DataFrame) -> DataFrame:
    """Return the totals for a batch's latest rows. They span a narrow time range, so few stored rows are read."""
    return table.lookup(
        written_df.orderBy(*table.key, ascending=False).limit(PREVIEW_ROWS), table.key
    )


class ChannelViews(ForumJob):
    """Count views per second and channel under the row key `<second>+<channel>`."""

    columns = ("ts", "channel", "action")

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        key_schema = "ts timestamp, day date, channel string, row_key string"
        self.views = AggregateTable(
            spark, f"{output}/views", key_schema, "views bigint", day="day"
        )

    def add(self, events: DataFrame, tag: str) -> DataFrame:
        key_exprs = {
            "row_key": composite_key(format_timestamp("ts"), F.col("channel")),
            "day": to_utc_date("ts"),
        }
        written_df = self.views.write(
            forum.channel_views(events).withColumns(key_exprs), tag
        )
        return _get_latest_totals(self.views, written_df).select("row_key", "views")

    def changes(self, tag: str) -> dict[str, DataFrame]:
        """Return the changes for a writer, adding the changed `views` in cell format under the key `channel`."""
        changes = super().changes(tag)
        if "views" in changes:
            cell_cols = cells.cell(
                F.col("row_key"), cells.DEFAULT_FAMILY, F.col("row_key"), F.col("views")
            )
            changes["channel"] = changes["views"].select(*cell_cols, "version")
        return changes

    def result(self) -> DataFrame:
        return self.views.read().select("row_key", "ts", "channel", "views")


class OnlineUsers(ForumJob, RunningTotalsJob):
    """Maintain exact distinct viewer counts per interval. All anonymous users count as one viewer."""

    columns = ("ts", "user_id", "action")

    def __init__(self, spark: SparkSession, output: str, interval_seconds: int = 1):
        super().__init__(spark, output)
        self.interval_seconds = interval_seconds
        self.online = AggregateTable(
            spark,
            f"{output}/online",
            "ts timestamp, day date",
            "users bigint",
            day="day",
        )

    def tally(self, events: DataFrame) -> DataFrame:
        return forum.viewer_views(
            events, interval_start("ts", self.interval_seconds).alias("ts")
        )

    def update(self, totals: DataFrame, deltas: DataFrame, tag: str) -> DataFrame:
        # A user is new for an interval if all their views in it come from this batch.
        new_viewers = totals.join(deltas, ["ts", "viewer", "views"], "left_semi")
        interval_deltas = new_viewers.groupBy("ts", to_utc_date("ts").alias("day")).agg(
            F.count("*").alias("users")
        )
        return _get_latest_totals(
            self.online, self.online.write(interval_deltas, tag)
        ).drop("day")

    def result(self) -> DataFrame:
        return self.online.read().drop("day")


class ForumDashboard(ForumJob, RunningTotalsJob):
    """Track views, unique users, registrations and bounce rate per day and channel."""

    columns = ("day", "channel", "user_id", "action")
    COUNTS = ("pv", "uv", "registrations", "identified", "bounced")

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        value_schema = ", ".join(
            [*(f"{name} bigint" for name in self.COUNTS), "bounce_rate double"]
        )
        self.dashboard = UpsertTable(
            spark,
            f"{output}/dashboard",
            "day date, channel string",
            value_schema,
            day="day",
        )

    def tally(self, events: DataFrame) -> DataFrame:
        return events.groupBy("day", "channel", viewer()).agg(
            F.count_if(is_view()).alias("views"),
            F.count_if(is_registration()).alias("registrations"),
        )

    def update(self, totals: DataFrame, deltas: DataFrame, tag: str) -> DataFrame:
        keys = self.dashboard.key
        views_after = F.col("total")
        is_identified = F.col("viewer") != ANONYMOUS_USER_ID
        views_before = views_after - F.col("views")

        def count_delta(condition_before: Column, condition_after: Column) -> Column:
            return F.count_if(condition_after) - F.count_if(condition_before)

        metrics = (
            deltas.join(
                totals.select(*keys, "viewer", F.col("views").alias("total")),
                [*keys, "viewer"],
            )
            .groupBy(*keys)
            .agg(
                F.sum("views").alias("pv"),
                count_delta(views_before > 0, views_after > 0).alias("uv"),
                F.sum("registrations").alias("registrations"),
                count_delta(
                    is_identified & (views_before > 0),
                    is_identified & (views_after > 0),
                ).alias("identified"),
                count_delta(
                    is_identified & (views_before == 1),
                    is_identified & (views_after == 1),
                ).alias("bounced"),
            )
            .unionByName(
                self.dashboard.lookup(
                    totals.select(*keys).distinct(), keys, without=tag
                ).drop("bounce_rate")
            )
            .groupBy(*keys)
            .agg(*[F.sum(name).alias(name) for name in self.COUNTS])
            .withColumn("bounce_rate", F.try_divide("bounced", "identified"))
        )
        return self.dashboard.write(metrics, tag).drop("identified", "bounced")

    def result(self) -> DataFrame:
        return self.dashboard.read().drop("identified", "bounced")


class SessionTable(KeyedTable):
    """Sessions per user. Sessions from different batches are merged when within `gap_seconds` of each other."""

    def __init__(self, spark: SparkSession, path: str, gap_seconds: int):
        value_schema = (
            "session_start timestamp, session_end timestamp, event_count bigint, channel_names array<string>, "
            "registered boolean"
        )
        super().__init__(spark, path, "user_id bigint", value_schema)
        self.gap = gap_seconds

    def _combine(self, rows: DataFrame, from_start: bool) -> DataFrame:
        return sessions.merge_forum_sessions(rows, self.gap)


class ForumSessions(ForumJob):
    """Sessionize the events of identified users, merging sessions when a late event closes the gap between them.

    Each batch writes and previews only the sessions of its own events, without reading earlier ones. The
    table merges adjacent sessions on read and during compaction, just as a counter table sums its rows.
    """

    columns = ("ts", "user_id", "channel", "action")

    def __init__(
        self, spark: SparkSession, output: str, gap_seconds: int = sessions.SESSION_GAP
    ):
        super().__init__(spark, output)
        self.sessions = SessionTable(spark, f"{output}/sessions", gap_seconds)

    def add(self, events: DataFrame, tag: str) -> DataFrame:
        gap = self.sessions.gap
        return self.sessions.write(
            sessions.merge_forum_sessions(
                sessions.build_partial_forum_sessions(events, gap), gap
            ),
            tag,
        )

    def result(self) -> DataFrame:
        channel_count = F.size("channel_names").cast("long").alias("channels")
        stored_df = self.sessions.read()
        return stored_df.select(
            "user_id",
            "session_start",
            "session_end",
            "event_count",
            channel_count,
            "registered",
        )


class UserStates(StatefulJob):
    """Maintain one current record per identified user: last event, running view count and registration time."""

    def __init__(self, spark: SparkSession, output: str):
        self.table = UpsertTable(
            spark,
            f"{output}/users",
            "user_id bigint",
            "first_seen timestamp, last_seen timestamp, last_page_id bigint, last_channel string, "
            "last_action string, views bigint, registered_at timestamp",
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return forum.user_states(forum_events(source))


class RegistrationAttribution(ForumJob, RunningTotalsJob):
    """Attribute each registration to the user's last preceding view, regardless of arrival order."""

    columns = ("user_id", *EVENT_ORDER, "page_id", "channel", "action")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lookback_seconds: int = sessions.SESSION_GAP,
    ):
        super().__init__(spark, output)
        self.lookback = lookback_seconds
        key_schema = "ts timestamp, day date, user_id bigint"
        value_schema = (
            "view struct<ts: timestamp, topic: string, shard_no: bigint, log_offset: bigint, "
            "page_id: bigint, channel: string>"
        )
        aggs = {"view": F.max("view")}
        self.attributions = AggregateTable(
            spark, f"{output}/attributions", key_schema, value_schema, aggs, day="day"
        )

    def tally(self, events: DataFrame) -> DataFrame:
        return journeys.build_lookback_blocks(events, self.lookback)

    def update(self, totals: DataFrame, deltas: DataFrame, tag: str) -> DataFrame:
        written_df = self.attributions.write(
            journeys.attribute_registrations(totals).withColumn(
                "day", to_utc_date("ts")
            ),
            tag,
        )
        # This batch's registrations have all their lookback blocks. For older ones, the table keeps the later view.
        return self._flatten(
            written_df.join(
                journeys.attribute_registrations(deltas), ["user_id", "ts"], "left_semi"
            )
        )

    def result(self) -> DataFrame:
        return self._flatten(self.attributions.read())

    @staticmethod
    def _flatten(attributions: DataFrame) -> DataFrame:
        timestamp_cols = [
            F.col("ts").alias("registered_at"),
            F.col("view.ts").alias("viewed_at"),
        ]
        return attributions.select(
            "user_id", *timestamp_cols, "view.page_id", "view.channel"
        )
