"""Repair conversations so that each has an optional system turn followed by user/assistant exchanges.

Spark sorts the turns, detects their faults and applies the edits. The parser sees only a role code and a fault code
per turn, and parses each distinct pattern once per batch.

Long conversations are split into segments that are parsed in parallel, each from every possible entry state. Dynamic
programming over the small per-segment transition tables selects the boundary states of the minimum-cost repair, and
each segment is then repaired between its entry and exit states. The result matches parsing the conversation unsplit.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    lit,
    posexplode,
    regexp_count,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from kinledger.llm.frames import join_stored, kept
from kinledger.llm.repair.parser import (
    ACCEPTED,
    ENTRIES,
    FAULTS,
    NEW_ROLES,
    START,
    EditCosts,
    find_min_cost_repairs,
)
from kinledger.llm.repair.segments import UNSEGMENTED, segment_conversations
from kinledger.llm.workers import Batches, map_batches
from kinledger.operators.skew import get_shuffle_partitions
from kinledger.sources.scratch import Scratch

_TRANSITIONS_SCHEMA = (
    "array<struct<entry: int, exit: int, cost: long, audit_rank: int, length: int>>"
)
_REPAIR_SCHEMA = "struct<cost: long, audit: string, steps: array<struct<edit: string, source: int, role: string>>>"
_ROUTE_SCHEMA = "conversation long, segment long, entry long, exit long, offset long"


@dataclass(frozen=True)
class RepairResult:
    """Materialized output of `repair_conversations`, exposed as repaired turns and as a report."""

    segments: DataFrame

    def turns(self) -> DataFrame:
        """Return the repaired turns: `conv_id`, zero-based `position`, `edit`, original `turn`, `role` and `text`."""
        exploded = self.segments.select("conv_id", "offset", posexplode("repaired"))
        return exploded.selectExpr("conv_id", "offset + pos AS position", "col.*")

    def report(self) -> DataFrame:
        """Return one row per `conv_id` summarizing the faults found and the edits applied.

        `gaps` counts missing turn numbers between the minimum and maximum. `blank`, `duplicate` and `truncated` count
        turns by their first fault, and `illegal` counts invalid role transitions between adjacent turns. `audit` has
        one letter per edit, and `cost` is their total cost. `repaired_sha256` hashes the repaired `role:text` lines.
        """
        turn_numbers = array_distinct(array_compact("numbers"))
        bounds = (
            array_min(turn_numbers).alias("low"),
            array_max(turn_numbers).alias("high"),
        )
        aggregated = self.segments.groupBy("conv_id", "conversation").agg(
            sort_array(
                collect_list(struct("segment", "audit", "initials", *bounds))
            ).alias("parts"),
            F.sum(size(turn_numbers)).alias("numbers"),
            F.sum("cost").alias("cost"),
            F.max(
                when(col("segment") == UNSEGMENTED, sha2(_build_transcript(), 256))
            ).alias("digest"),
            *(
                F.sum(regexp_count("faults", lit(code))).alias(name)
                for name, code in FAULTS.items()
            ),
        )
        overlap_count_expr = "size(filter(parts, (part, place) -> part.low = get(parts, place - 1).high))"
        initials = "array_join(parts.initials, '')"
        return aggregated.join(
            self._digests_of_long(), "conversation", "left"
        ).selectExpr(
            "conv_id",
            f"coalesce(array_max(parts.high) - array_min(parts.low) + 1 - numbers + {overlap_count_expr}, 0) AS gaps",
            *FAULTS,
            f"length({initials}) - 1L - regexp_count({initials}, '[sa](?=u)|u(?=a)') AS illegal",
            "cost",
            "array_join(parts.audit, '') AS audit",
            "coalesce(digest, long_digest, sha2('', 256)) AS repaired_sha256",
        )

    def _digests_of_long(self) -> DataFrame:
        """Hash each long conversation by streaming its segments in order, since SHA-256 cannot be parallelized."""
        split_segments = self.segments.where(
            f"segment <> {UNSEGMENTED} AND size(repaired) > 0"
        )
        texts = split_segments.select(
            "conversation", "segment", _build_transcript().cast("binary").alias("text")
        )
        sorted_texts = texts.repartition("conversation").sortWithinPartitions(
            "conversation", "segment"
        )
        return map_batches(
            sorted_texts, _compute_digests, "conversation long, long_digest string"
        )


def repair_conversations(
    turns: DataFrame, costs: EditCosts | None = None, segment_turns: int = 256
) -> RepairResult:
    """Apply the minimum-cost edits that make each conversation (`conv_id`, `turn`, `role`, `text`) well formed.

    Roles are identified by their initial: s, u or a. A turn's fault is the first that applies: *blank*, *duplicate*
    (same role and text as an earlier turn) or *truncated* (not ending in '.', '!' or '?'). Blank and duplicate turns
    must be deleted. Other turns may be kept, deleted or reassigned to user or assistant, and an empty turn of either
    role may be inserted anywhere. Cost ties go to the repair whose audit string sorts first. If every turn is deleted,
    the conversation is left empty.

    Turns are ordered by number (nulls first), with ties broken by role and text. A null role or text is treated as
    empty, repeated rows are duplicates, and rows with a null `conv_id` form one conversation. Texts are used in full,
    other columns are ignored, and empty input yields empty output. `segment_turns` limits the number of turns collected
    into one row and does not affect the result.
    """
    costs = costs or EditCosts()
    with Scratch(turns.sparkSession) as scratch:
        segments = segment_conversations(turns, segment_turns, scratch)
        transitions = _apply_per_distinct_row(
            lambda *args: _compute_transitions(*args, costs),
            _TRANSITIONS_SCHEMA,
            "initials",
            "faults",
        )
        split_segments = segments.where(col("segment") != UNSEGMENTED).select(
            "conversation", "segment", "initials", "faults"
        )
        split_segments = split_segments.repartition(
            get_shuffle_partitions(split_segments), "segment"
        ).withColumn("crossings", transitions)
        routes = scratch.stage(
            split_segments.drop("initials", "faults")
            .groupBy("conversation")
            .applyInArrow(_find_best_route, _ROUTE_SCHEMA)
        )
        routed = join_stored(segments, routes, ["conversation", "segment"], "left")
        routed = routed.fillna({"entry": START, "exit": ACCEPTED, "offset": 0})
        repair = _apply_per_distinct_row(
            lambda *args: _repair_segment(*args, costs),
            _REPAIR_SCHEMA,
            "initials",
            "faults",
            "entry",
            "exit",
        )
        repaired = routed.withColumn("repair", repair).select(
            *(
                "conv_id",
                "conversation",
                "segment",
                "offset",
                "initials",
                "faults",
                "repair.cost",
                "repair.audit",
            ),
            col("turns.turn").alias("numbers"),
            transform("repair.steps", _build_repaired_turn).alias("repaired"),
        )
        return RepairResult(kept(repaired))


def _apply_per_distinct_row(func, data_type: str, *columns: str) -> Column:
    """Apply `func` to columns of short values as an Arrow UDF, calling it once per distinct row in each batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(data_type))

    def apply_to_batch(*arrays: pa.Array) -> pa.Array:
        row_to_index: dict[tuple, int] = {}
        rows = zip(*(array.to_pylist() for array in arrays), strict=True)
        indices = [row_to_index.setdefault(row, len(row_to_index)) for row in rows]
        return pa.array([func(*row) for row in row_to_index], arrow_type).take(
            pa.array(indices, pa.int32())
        )

    return arrow_udf(apply_to_batch, data_type)(*columns)


def _compute_transitions(initials: str, faults: str, costs: EditCosts) -> list[tuple]:
    """Return a segment's cheapest transition per entry/exit state pair. Audit ranks replace audits as tie-breakers."""
    transitions = []
    for entry_state in ENTRIES:
        sorted_repairs = sorted(
            find_min_cost_repairs(initials, faults, entry_state, costs).items(),
            key=lambda item: item[1].audit,
        )
        transitions += [
            (entry_state, exit_state, repair.cost, rank, len(repair.roles))
            for rank, (exit_state, repair) in enumerate(sorted_repairs)
        ]
    return transitions


def _find_best_route(segments: pa.Table) -> pa.Table:
    """Find the best transition from each state in a backward pass, then trace the optimal route from `START`."""
    segments = segments.sort_by("segment")
    remaining_costs = {ACCEPTED: 0}
    best_by_segment = []
    for index in reversed(range(len(segments))):
        best_by_entry = {}
        for entry_state, exit_state, cost, rank, length in (
            transition.values() for transition in segments["crossings"][index].as_py()
        ):
            if exit_state in remaining_costs:
                transition = (
                    cost + remaining_costs[exit_state],
                    rank,
                    exit_state,
                    length,
                )
                best_by_entry[entry_state] = min(
                    transition, best_by_entry.get(entry_state, transition)
                )
        remaining_costs = {
            entry_state: transition[0]
            for entry_state, transition in best_by_entry.items()
        }
        best_by_segment.append(best_by_entry)
    states, offsets = [START], [0]
    for best_by_entry in reversed(best_by_segment):
        *_, exit_state, length = best_by_entry[states[-1]]
        states.append(exit_state)
        offsets.append(offsets[-1] + length)
    key_columns = {name: segments[name] for name in ("conversation", "segment")}
    return pa.table(
        key_columns | {"entry": states[:-1], "exit": states[1:], "offset": offsets[:-1]}
    )


def _repair_segment(
    initials: str, faults: str, entry_state: int, exit_state: int, costs: EditCosts
) -> tuple:
    """Return the repair's cost, its audit string and an (edit, source index, new role) step for each output turn."""
    repair = find_min_cost_repairs(initials, faults, entry_state, costs)[exit_state]
    source_indices = count()
    roles = iter(repair.roles)
    steps = []
    for edit in repair.audit:
        source_index = None if edit == "I" else next(source_indices)
        if edit != "D":
            role = next(roles)
            steps.append((edit, source_index, None if edit == "K" else NEW_ROLES[role]))
    return repair.cost, repair.audit, steps


def _build_repaired_turn(step: Column) -> Column:
    source = get("turns", step.source)
    role = coalesce(step.role, source.role)
    text = coalesce(source.text, lit(""))
    return struct(
        step.edit.alias("edit"),
        source.turn.alias("turn"),
        role.alias("role"),
        text.alias("text"),
    )


def _build_transcript() -> Column:
    return array_join(
        transform("repaired", lambda turn: concat(turn.role, lit(":"), turn.text)), "\n"
    )


def _compute_digests(batches: Batches) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conversation, segments in groupby(rows, lambda row: row["conversation"]):
        digest = hashlib.sha256(next(segments)["text"])
        for segment in segments:
            digest.update(b"\n" + segment["text"])
        yield pa.record_batch(
            {"conversation": [conversation], "long_digest": [digest.hexdigest()]}
        )
