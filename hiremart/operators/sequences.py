"""Date differences between consecutive events in an event log."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from hiremart.operators.rows import literal_rows, get_schema_ddl, union_by_name
from hiremart.operators.skew import HOT_KEY_THRESHOLD, crowded_keys


def days_since_previous(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_id_col: str,
    output_col: str,
    crowded_above: int | None = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return one row per event, with the calendar days since the key's previous event in `output_col`.

    Events are ordered by `time_col`, then `event_id_col`, then the remaining columns. Exact duplicates are
    dropped; rows that share an id but otherwise differ are kept. Regular keys need one shuffle and one window.
    Hot keys, estimated to exceed `crowded_above` rows, use a longer plan that gives the same result without
    moving all their events to one partition. Pass `crowded_above=None` if there are known to be no hot keys.
    """
    order = list(
        dict.fromkeys(
            [
                time_col,
                event_id_col,
                *(name for name in events.columns if name not in keys),
            ]
        )
    )
    hot_keys = crowded_keys(events, keys, crowded_above) if crowded_above else []
    if not hot_keys:
        return _gaps_by_event_window(events, keys, order, output_col)
    hot_keys_df = F.broadcast(
        literal_rows(
            events.sparkSession,
            map(Row.asDict, hot_keys),
            get_schema_ddl(events.select(*keys)),
        )
    )
    regular_df, skewed_df = (
        events.join(hot_keys_df, list(keys), how) for how in ("left_anti", "left_semi")
    )
    return union_by_name(
        [
            _gaps_by_event_window(regular_df, keys, order, output_col),
            _gaps_by_daily_window(skewed_df, keys, order, output_col),
        ]
    )


def _gaps_by_event_window(
    events: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    time_col = order[0]
    matches_previous = (
        F.lag(name).over(window).eqNullSafe(F.col(name)) for name in order
    )
    is_duplicate = reduce(and_, matches_previous, F.row_number().over(window) > 1)
    gaps = events.withColumns(
        {
            output_col: F.datediff(time_col, F.lag(time_col).over(window)),
            "_copy": is_duplicate,
        }
    )
    return gaps.where("NOT _copy").drop("_copy")


def _gaps_by_daily_window(
    events: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Compute gaps with a window over one row per key and day, since only a day's first event can have a nonzero gap."""
    row_struct = F.struct(*order, *keys)
    previous_day = F.lag("_day").over(Window.partitionBy(*keys).orderBy("_day"))
    daily_first_events = (
        events.groupBy(*keys, F.to_date(order[0]).alias("_day"))
        .agg(F.min(row_struct).alias("_opener"))
        .select("_opener", F.datediff("_day", previous_day).alias(output_col))
    )
    same_day_gap = F.datediff(order[0], order[0])
    return (
        events.distinct()
        .join(daily_first_events, row_struct == F.col("_opener"), "left")
        .withColumn(
            output_col,
            F.when(F.isnull("_opener"), same_day_gap).otherwise(F.col(output_col)),
        )
        .drop("_opener")
    )
