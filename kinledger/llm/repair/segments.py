"""Group conversation turns into segments of bounded length and detect each turn's fault."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    exists,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from kinledger.llm.frames import join_stored
from kinledger.llm.repair.parser import FAULTS
from kinledger.sources.scratch import Scratch

# Segment id for a conversation that was not split.
UNSEGMENTED = -1
_TURN_COLUMNS = ("turn", "role", "text")


def segment_conversations(
    turns: DataFrame, segment_turns: int, scratch: Scratch
) -> DataFrame:
    """Return one row per `conv_id` and `segment`, with sorted `turns` and per-turn codes in `initials` and `faults`.

    Segment ids increase in turn order. `conversation` is a hash of `conv_id`, used as a null-safe join key.
    """
    content_columns = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    turns = turns.select(
        "conv_id",
        xxhash64("conv_id").alias("conversation"),
        col("turn").cast("long"),
        *content_columns,
    )
    long_conversations = scratch.stage(
        turns.groupBy("conversation")
        .count()
        .filter(col("count") > segment_turns)
        .drop("count")
    )
    turns = turns.withColumn("spread", xxhash64(*_TURN_COLUMNS))
    assigned_turns = join_stored(
        turns, long_conversations, ["conversation"], "left_anti", "spread"
    )
    assigned_turns = assigned_turns.withColumns(
        {"segment": lit(UNSEGMENTED).cast("long"), "is_repeat": lit(False)}
    )
    if long_conversations.count():
        split_turns = _split_long_conversations(
            join_stored(
                turns, long_conversations, ["conversation"], "left_semi", "spread"
            ),
            segment_turns,
            scratch,
        )
        assigned_turns = assigned_turns.unionByName(
            split_turns.select(assigned_turns.columns)
        )
    sorted_turns = sort_array(collect_list(struct(*_TURN_COLUMNS, "is_repeat"))).alias(
        "turns"
    )
    segments = assigned_turns.groupBy("conv_id", "conversation", "segment").agg(
        sorted_turns
    )
    code_columns = {
        "initials": transform("turns", _get_role_initial),
        "faults": transform("turns", _detect_fault),
    }
    return segments.withColumns(
        {name: array_join(codes, "") for name, codes in code_columns.items()}
    )


def _split_long_conversations(
    turns: DataFrame, segment_turns: int, scratch: Scratch
) -> DataFrame:
    """Globally sort long conversations, split them into segments, and flag duplicate turns across each conversation.

    Both sets of row ids are staged before use so that a task retry cannot change them. The first set breaks ties
    between identical rows.
    """
    numbered_turns = scratch.stage(
        turns.withColumn("place", monotonically_increasing_id())
    )
    sorted_turns = numbered_turns.orderBy(
        "conv_id", *_TURN_COLUMNS, "place"
    ).withColumn("place", monotonically_increasing_id())
    content_hashes = {
        "content": xxhash64("conv_id", "role", "text"),
        "content_check": F.hash("conv_id", "role", "text"),
    }
    sorted_turns = scratch.stage(sorted_turns.withColumns(content_hashes))
    occurrences = sorted_turns.groupBy(*content_hashes).agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    joined = join_stored(
        sorted_turns,
        scratch.stage(occurrences.filter("first < last")),
        list(content_hashes),
        "left",
        "place",
    )
    return joined.selectExpr(
        "*",
        f"place div {segment_turns} AS segment",
        "(place > first) IS TRUE AS is_repeat",
    )


def _get_role_initial(turn: Column) -> Column:
    initial = substring(turn.role, 1, 1)
    return when(initial.isin("s", "u", "a"), initial).otherwise("?")


def _detect_fault(turn: Column, place: Column) -> Column:
    is_duplicate = exists(
        F.slice("turns", 1, place),
        lambda other: (other.role == turn.role) & (other.text == turn.text),
    )
    return (
        when(~turn.text.rlike(r"\S"), FAULTS["blank"])
        .when(turn.is_repeat | is_duplicate, FAULTS["duplicate"])
        .when(~turn.text.rlike(r"[.!?]\s*+\z"), FAULTS["truncated"])
        .otherwise("-")
    )
