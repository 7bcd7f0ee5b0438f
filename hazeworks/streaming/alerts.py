"""Alerts with hysteresis: they open above a pollutant's limit and clear below a lower threshold.

Points are evaluated in event-time order but may arrive up to two days late, so recent results can
still change. No on-time row can have an event time before the watermark (`horizon`), so alerts
that cleared before it are final. When a series receives a new point, its recent alerts are
recomputed from the watermark onward: they are visible immediately and corrected if late data
changes them. Points are written once, and series without new points are left unchanged.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lag,
    lead,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from hazeworks.functions.times import DAY, time_bucket
from hazeworks.operators.joins import join_lookup
from hazeworks.operators.rows import union_all
from hazeworks.operators.runs import merge_latched_intervals
from hazeworks.plans.sensors.health import MAX_DELAY
from hazeworks.plans.trends.limits import get_daily_limits
from hazeworks.schemas import Table
from hazeworks.session import run_concurrently
from hazeworks.sources.scratch import stage_to_parquet
from hazeworks.sources.warehouse import Transaction
from hazeworks.streaming.arrivals import filter_on_time_readings
from hazeworks.streaming.output import LandingOrderError, StreamOutput

# An alert clears at the first point below this fraction of the limit.
CLEAR_THRESHOLD_RATIO = 0.75

_SERIES_KEY_COLUMNS = {"sensor_id": "bigint", "pollutant": "string"}
_ALERT_COLUMNS = {
    **_SERIES_KEY_COLUMNS,
    "opened_at": "timestamp",
    "cleared_at": "timestamp",
    "points": "bigint",
    "peak_value": "double",
}
FINAL_ALERTS = Table("final_alerts", _ALERT_COLUMNS)
RECENT_ALERTS = Table("recent_alerts", _ALERT_COLUMNS)

# State needed to resume a series: the watermark at its last batch, the alert that was open at
# that watermark, and its points since then.
_SERIES_WATERMARKS = Table(
    "series_horizons", {**_SERIES_KEY_COLUMNS, "horizon": "timestamp"}
)
_ALERT_POINTS = Table(
    "alert_points",
    {**_SERIES_KEY_COLUMNS, "start": "timestamp", "peak": "double"},
    dated_by="date_from_unix_date(int(floor(unix_seconds(start) / 86400)))",
    sorted_by=("sensor_id", "start"),
)
_OPEN_AT_WATERMARK = Table(
    "open_at_horizon",
    {
        **_SERIES_KEY_COLUMNS,
        "start": "timestamp",
        "signal": "boolean",
        "points": "bigint",
        "peak": "double",
    },
)
_WATERMARK_KEY = "alerts.horizon"


def _get_alert_intervals(intervals: DataFrame) -> DataFrame:
    """Return the merged intervals during which an alert is open, with their `cleared_at` times."""
    keys = [*_SERIES_KEY_COLUMNS, "within_day"]
    next_start = lead("start").over(Window.partitionBy(*keys).orderBy("start"))
    return (
        merge_latched_intervals(intervals, keys)
        .withColumn("cleared_at", next_start)
        .filter("signal")
    )


def _daily_spells(
    points: DataFrame, pollutants: DataFrame, horizon: Column
) -> DataFrame:
    """Merge points into intervals per day and side of the watermark to avoid hot-sensor skew.

    An alert that both opens and clears within one group is tagged with `within_day`, as is the
    interval that clears it. Only the few remaining intervals need to be merged across days.
    """
    peak = col("peak")
    limit = col("daily_limit")
    signal = col("signal")
    point_intervals = points.join(
        get_daily_limits(pollutants), "pollutant"
    ).withColumns(
        {
            "signal": when(peak > limit, True).when(
                peak < CLEAR_THRESHOLD_RATIO * limit, False
            ),
            "points": lit(1),
            "day": time_bucket("start", DAY),
            "behind": col("start") < horizon,
        }
    )
    group_keys = [*_SERIES_KEY_COLUMNS, "day", "behind"]
    window = Window.partitionBy(*group_keys).orderBy("start")
    is_complete_alert = (
        signal & lag(signal).over(window).isNotNull() & ~lead(signal).over(window)
    )
    clears_complete_alert = ~signal & ~lag(signal, 2).over(window)
    return (
        merge_latched_intervals(point_intervals, group_keys)
        .withColumn(
            "within_day", when(is_complete_alert | clears_complete_alert, col("day"))
        )
        .drop("day", "behind")
    )


def _advance_watermark(txn: Transaction, points: DataFrame) -> Column | None:
    """Advance the watermark from the latest arrival time and return it, or None if no points."""
    min_event_time, max_landed_at = points.agg(
        unix_seconds(F.min("start")), unix_seconds(F.max("landed_at"))
    ).first()
    if max_landed_at is None:
        return None
    previous_watermark = txn.notes.get(_WATERMARK_KEY, -math.inf)
    if min_event_time < previous_watermark:
        raise LandingOrderError(
            "On-time rows arrived behind alerts that are already final"
        )
    txn.notes[_WATERMARK_KEY] = max(previous_watermark, max_landed_at - MAX_DELAY)
    return timestamp_seconds(lit(txn.notes[_WATERMARK_KEY]))


def _read_pending_points(txn: Transaction, series: DataFrame) -> DataFrame:
    """Read each given series' stored points at or after its watermark (at most two days' worth)."""
    watermarks = stage_to_parquet(
        txn.read(_SERIES_WATERMARKS).join(series, list(_SERIES_KEY_COLUMNS), "semi"),
        "horizons",
    )
    watermark_seconds = unix_seconds("horizon")
    daily_timestamps = sequence(
        watermark_seconds, watermark_seconds + MAX_DELAY + DAY - 1, lit(DAY)
    )
    days = watermarks.select(explode(daily_timestamps))
    partitions = txn.partitions_of(
        _ALERT_POINTS, days.select(timestamp_seconds("col").alias("start"))
    )
    join_key = struct(*_SERIES_KEY_COLUMNS).alias("series")
    stored_points = txn.read(_ALERT_POINTS, partitions).select("*", join_key)
    joined_df = join_lookup(
        stored_points, watermarks.select(join_key, "horizon"), "series", ["start"]
    )
    return joined_df.filter("start >= horizon").select(*_ALERT_POINTS.columns)


def _aggregate_peaks(points: DataFrame) -> DataFrame:
    aggregations = (F.max(name).alias(name) for name in ("peak", "landed_at"))
    return points.groupBy(*_SERIES_KEY_COLUMNS, "start").agg(*aggregations)


def _process_batch(
    txn: Transaction, batch_df: DataFrame, pollutants: DataFrame
) -> None:
    for table in (RECENT_ALERTS, _SERIES_WATERMARKS, _ALERT_POINTS, _OPEN_AT_WATERMARK):
        txn.create(table)
    new_points = stage_to_parquet(_aggregate_peaks(batch_df), "points")
    if (watermark := _advance_watermark(txn, new_points)) is None:
        return
    affected_series = stage_to_parquet(
        new_points.select(*_SERIES_KEY_COLUMNS).distinct(), "series"
    )
    points = _aggregate_peaks(
        union_all([_read_pending_points(txn, affected_series), new_points])
    )
    previously_open = txn.read(_OPEN_AT_WATERMARK).join(
        affected_series, list(_SERIES_KEY_COLUMNS), "semi"
    )

    def replace_series_rows(table: Table, df: DataFrame) -> None:
        txn.replace_rows(
            table, txn.partitions_of(table, affected_series), affected_series, df
        )

    intervals = stage_to_parquet(
        union_all([_daily_spells(points, pollutants, watermark), previously_open]),
        "spells",
    )
    alerts = _get_alert_intervals(intervals).withColumnsRenamed(
        {"start": "opened_at", "peak": "peak_value"}
    )
    is_final = coalesce(col("cleared_at") < watermark, lit(False))
    is_before_watermark = col("start") < watermark
    open_at_watermark = _get_alert_intervals(
        intervals.filter(is_before_watermark)
    ).filter(col("cleared_at").isNull())
    run_concurrently(
        txn.spark,
        lambda: txn.append(FINAL_ALERTS, alerts.filter(is_final)),
        lambda: txn.append(_ALERT_POINTS, new_points.filter(~is_before_watermark)),
        lambda: replace_series_rows(RECENT_ALERTS, alerts.filter(~is_final)),
        lambda: replace_series_rows(_OPEN_AT_WATERMARK, open_at_watermark),
        lambda: replace_series_rows(
            _SERIES_WATERMARKS, affected_series.withColumn("horizon", watermark)
        ),
    )


def watch_limits(
    raw: DataFrame, pollutants: DataFrame, output: StreamOutput
) -> list[StreamingQuery]:
    """Maintain limit alerts for all sensors. Rows must arrive in `landed_at` order."""
    points = (
        filter_on_time_readings(raw)
        .filter(col("value") >= 0)
        .withColumnsRenamed(
            {"parameter": "pollutant", "datetime_utc": "start", "value": "peak"}
        )
        .select(*_ALERT_POINTS.columns, "landed_at")
    )
    query = output.commit_each_batch(
        FINAL_ALERTS,
        points,
        lambda txn, batch_df: _process_batch(txn, batch_df, pollutants),
    )
    return [query]


def read_alerts(output: StreamOutput) -> DataFrame:
    """Read all final and recent alerts. `cleared_at` is null for alerts that are still open."""
    snapshot = output.warehouse.snapshot()
    if not snapshot.has(FINAL_ALERTS):
        return FINAL_ALERTS.empty(output.spark)
    return snapshot.read(FINAL_ALERTS).unionByName(snapshot.read(RECENT_ALERTS))
