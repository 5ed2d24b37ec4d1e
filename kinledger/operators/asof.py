"""As-of join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from kinledger.operators.skew import HeavyKeys
from kinledger.operators.windows import following, previous, with_windows


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    heavy_keys: HeavyKeys,
    time_col: str,
    row_id: str,
    forward: bool = False,
) -> DataFrame:
    """Left join each row to the latest event with the same key at or before its `time_col`.

    With `forward`, match the earliest event at or after it instead. `events` must be unique by key and time; null keys
    and times never match. Rows and events are sorted together and events are forward- or back-filled, so the cost is
    one sort regardless of how many rows and events share a key. A range join would compare every pair.
    """
    key = heavy_keys.column
    payload_cols = [name for name in events.columns if name not in (key, time_col)]
    tagged_events = events.dropna(subset=[key, time_col]).select(
        key,
        time_col,
        lit(1 if forward else -1).alias("_side"),
        struct(*payload_cols).alias("_event"),
    )
    merged = df.withColumn("_side", lit(0)).unionByName(
        tagged_events, allowMissingColumns=True
    )
    nearest = following if forward else previous
    matched = with_windows(
        merged, heavy_keys, [time_col, "_side", row_id], _match=nearest("_event")
    ).filter("_side = 0")
    match = when(isnotnull(time_col), col("_match"))
    return matched.select(
        *df.columns, *(match[name].alias(name) for name in payload_cols)
    )
