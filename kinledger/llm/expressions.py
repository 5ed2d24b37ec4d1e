"""Column expressions for edit distance and for searching constant arrays. All are evaluated in the JVM."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    get,
    getbit,
    least,
    length,
    lit,
    reverse,
    sequence,
    shiftright,
    split,
    struct,
    substr,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would otherwise re-evaluate it at every use."""
    return transform(array(value), lambda bound: body(bound))[0]


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array of any length from a single literal. Values must be numbers or strings without commas."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def binary_search_max(
    upper_bound: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Binary search for the largest n in [0, `upper_bound`] satisfying `predicate`, which must hold for all smaller n."""

    def try_set_bit(acc: Column, bit: Column) -> Column:
        candidate = acc + call_function("shiftleft", lit(1), bit)
        return when(
            (candidate <= upper_bound) & predicate(candidate), candidate
        ).otherwise(acc)

    return aggregate(
        sequence(length(F.bin(upper_bound)) - 1, lit(0)), lit(0), try_set_bit
    )


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length in characters of the longest common prefix of two strings."""
    min_length = least(length(left), length(right))
    return let(
        min_length,
        lambda limit: binary_search_max(
            limit, lambda size: F.left(left, size) == F.left(right, size)
        ),
    )


def banded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the character-level Levenshtein distance between two strings, capped at `max_edits + 1`.

    The common prefix and suffix are stripped first. The remainder takes one step of Myers' bit-vector recurrence per
    character, on a machine word that holds only the 2 * max_edits + 1 central diagonals (Hyyrö, "A bit-vector algorithm
    for computing Levenshtein and Damerau edit distances", 2003).
    """
    if not 0 <= max_edits <= 30:
        raise ValueError(
            "max_edits must be from 0 to 30, so that the band fits into 64 bits"
        )

    def split_chars(pair: Column) -> Column:
        return transform(pair, lambda text: F.slice(split(text, ""), 1, length(text)))

    stripped = let(
        let(array(left, right), _strip_prefix_and_reverse), _strip_prefix_and_reverse
    )
    return let(
        split_chars(stripped),
        lambda pair: _compute_band_distance(pair[0], pair[1], max_edits),
    )


def _strip_prefix_and_reverse(pair: Column) -> Column:
    prefix_length = common_prefix_length(pair[0], pair[1])
    return let(
        prefix_length,
        lambda size: transform(pair, lambda text: reverse(substr(text, size + 1))),
    )


def _compute_band_distance(
    row_chars: Column, column_chars: Column, max_edits: int
) -> Column:
    """Run the banded recurrence. At column j, state bit b marks a vertical delta of +1 or -1 at row j - max_edits + b."""
    band_mask = (1 << (2 * max_edits + 1)) - 1
    padding_mask = (1 << max_edits) - 1
    length_diff = F.size(row_chars) - F.size(column_chars)

    def make_state(vertical_pos: Column, vertical_neg: Column, edits: Column) -> Column:
        return struct(
            vertical_pos.cast("long").alias("rises"),
            vertical_neg.cast("long").alias("falls"),
            edits.alias("edits"),
        )

    def bit_or(*masks: Column) -> Column:
        return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)

    def bit_nor(*masks: Column) -> Column:
        return bit_or(*masks).bitwiseXOR(band_mask)

    def step(state: Column, column: Column) -> Column:
        def advance(diagonal_zero: Column) -> Column:
            horizontal_pos = bit_or(state.falls, bit_nor(diagonal_zero, state.rises))
            shifted = shiftright(diagonal_zero, 1)
            vertical_pos = bit_or(
                diagonal_zero.bitwiseAND(state.rises), bit_nor(shifted, horizontal_pos)
            )
            return make_state(
                vertical_pos,
                shifted.bitwiseAND(horizontal_pos),
                state.edits + 1 - getbit(diagonal_zero, length_diff + max_edits),
            )

        def find_diagonal_zeros(match_mask: Column) -> Column:
            carry = (match_mask.bitwiseAND(state.rises) + state.rises).bitwiseXOR(
                state.rises
            )
            return bit_or(carry, match_mask, state.falls).bitwiseAND(band_mask)

        matches = [
            when(
                get(row_chars, column + (bit - max_edits)) == get(column_chars, column),
                1 << bit,
            ).otherwise(0)
            for bit in range(2 * max_edits + 1)
        ]
        return when(state.edits > max_edits, state).otherwise(
            let(let(bit_or(*matches), find_diagonal_zeros), advance)
        )

    initial_state = make_state(
        lit(band_mask ^ padding_mask), lit(padding_mask), F.abs(length_diff)
    )
    columns = transform(column_chars, lambda _, column: column)
    return aggregate(
        columns,
        initial_state,
        step,
        lambda final_state: least(final_state.edits, lit(max_edits + 1)),
    )
