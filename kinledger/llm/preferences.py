"""Format chosen/rejected conversation pairs for preference training, using only native DataFrame operations."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from kinledger.llm.frames import join_stored, kept
from kinledger.operators.skew import find_heavy_keys
from kinledger.operators.windows import running_sum, with_windows
from kinledger.settings import Limits

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as `before_role`, role, `after_role`, text, `after_text`. Loss applies to `trained_roles` only."""

    before_role: str = "<|"
    after_role: str = "|>\n"
    after_text: str = "<|end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"

    def header(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn.role, lit(self.after_role))

    def body(self, turn: Column) -> Column:
        return concat(turn.text, lit(self.after_text))

    def rendered(self, turns: Column) -> Column:
        return array_join(
            transform(turns, lambda turn: concat(self.header(turn), self.body(turn))),
            "",
        )

    def loss_mask(self, turns: Column) -> Column:
        """Return the half-open character spans of the rendered turns covering each trained role's text and suffix."""

        def append_span(acc: Column, turn: Column) -> Column:
            start = acc.length + length(self.header(turn))
            end = start + length(self.body(turn))
            extended_spans = array_append(
                acc.spans, struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn.role.isin(*self.trained_roles), extended_spans).otherwise(
                acc.spans
            )
            return struct(end.alias("length"), spans.alias("spans"))

        empty_spans = array().cast("array<struct<start: int, end: int>>")
        return aggregate(
            turns,
            struct(lit(0).alias("length"), empty_spans.alias("spans")),
            append_span,
        ).spans


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate | None = None,
    turns_per_row: int | None = None,
) -> DataFrame:
    """Render each conversation pair as a shared `prompt` (their common prefix) and one completion per side.

    Both inputs have one row per turn: `pair_id`, `turn`, `role` and `text`. Each side is sorted, and the prompt ends at
    the first position where the sides differ in role or text, or where one ends. The result has one row per `pair_id`
    with `prompt`, `prompt_turns` and, for each side, its completion, turn count (`_turns`) and character spans to train
    on (`_mask`). `identical` flags pairs that never diverge; their completions are empty.

    Set `turns_per_row` for pairs too long to fit in one row. Each row then covers that many positions and has a `part`
    index. Concatenating the parts gives the full pair, and no single task ever holds all of it.

    Turns are ordered by number (nulls last), with ties broken by role and text. Exact duplicate rows are deduplicated;
    no other rows are dropped. A null text is treated as empty, a null role becomes the template's `missing_role`, and
    rows with a null `pair_id` form one pair. A side with no turns has an empty completion. Texts are never truncated,
    other columns are ignored, and empty input yields empty output.
    """
    template = template or ChatTemplate()
    turns = _turns(chosen, "chosen", template).union(
        _turns(rejected, "rejected", template)
    )
    group_keys = ["pair_id"]
    if turns_per_row:
        turns = _with_parts(turns, turns_per_row)
        group_keys = ["pair_id", "part"]
    side_aggs = (
        sort_array(collect_set(when(col("side") == side, col("said")))).alias(side)
        for side in SIDES
    )
    matches_expr = "zip_with(chosen, rejected, (a, b) -> (a.role = b.role AND a.text = b.text) IS TRUE)"
    pairs = (
        turns.groupBy(*group_keys)
        .agg(*side_aggs)
        .withColumn("fork", expr(f"int(array_position({matches_expr}, false)) - 1"))
    )
    pairs = pairs.selectExpr(
        "*", "fork < 0 AS identical", "IF(fork < 0, size(chosen), fork) AS prompt_turns"
    )
    if turns_per_row:
        pairs = _end_prompt_at_divergence(kept(pairs))

    columns = {
        "prompt": template.rendered(F.slice("chosen", 1, "prompt_turns")),
        "prompt_turns": col("prompt_turns"),
    }
    for side in SIDES:
        completion = F.slice(side, col("prompt_turns") + 1, size(side))
        columns |= {
            side: template.rendered(completion),
            f"{side}_turns": size(completion),
            f"{side}_mask": template.loss_mask(completion),
        }
    return pairs.select(
        *group_keys,
        *(column.alias(name) for name, column in columns.items()),
        "identical",
    )


def _turns(df: DataFrame, side: str, template: ChatTemplate) -> DataFrame:
    """Pack each turn into a `said` struct that sorts in conversation order and is equal only for duplicate rows."""
    turn_struct = struct(
        isnull("turn").alias("is_unnumbered"),
        "turn",
        coalesce("role", lit(template.missing_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
        array(isnull("role"), isnull("text")).alias("missing"),
    )
    return df.select("pair_id", lit(side).alias("side"), turn_struct.alias("said"))


def _with_parts(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Number each side's distinct turns and assign a `part`, using a global sort and a skew-aware window."""
    sorted_turns = kept(
        turns.distinct()
        .orderBy("pair_id", "said")
        .withColumn("place", monotonically_increasing_id())
    )
    heavy_keys = find_heavy_keys(
        sorted_turns, "pair_id", Limits.of(turns.sparkSession).heavy_key_rows
    )
    numbered_turns = with_windows(
        sorted_turns, heavy_keys, ["place"], ["side"], position=running_sum("1")
    )
    return numbered_turns.withColumn(
        "part", expr(f"(position - 1) div {turns_per_row}")
    )


def _end_prompt_at_divergence(parts: DataFrame) -> DataFrame:
    """Exclude all parts after a pair's first divergence from its prompt, even if the sides match again later."""
    parts = parts.withColumn("pair", xxhash64("pair_id"))
    divergences = (
        parts.filter("NOT identical")
        .groupBy("pair")
        .agg(F.min("part").alias("forking_part"))
    )
    prompt_turns = expr("IF(part > forking_part, 0, prompt_turns)")
    updated_columns = {
        "identical": isnull("forking_part"),
        "prompt_turns": prompt_turns,
    }
    return join_stored(
        parts, kept(divergences), ["pair"], "left", spread_by="part"
    ).withColumns(updated_columns)
