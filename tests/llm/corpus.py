"""Helpers for building small synthetic test corpora."""

import random
import re
import string
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kinledger.sources.literals import literal_frame

# Column names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = (
    "rank",
    "key",
    "range",
    "line",
    "outcome",
    "text_hash",
    "found_spans",
    "found_overlaps",
    "a.b",
)
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def frame(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return literal_frame(spark, rows, schema).repartition(2)


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("theirs") for name in (*CLASHING_NAMES, *extra_columns)}
    )


def keeps_clashing_columns(rows: list) -> bool:
    return all(row[name] == "theirs" for row in rows for name in CLASHING_NAMES)


def random_words(
    rng: random.Random, count: int, vocab_size: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def with_replacements(rng: random.Random, words: list[str], count: int) -> list[str]:
    positions = set(rng.sample(range(len(words)), count))
    return [
        f"x{rng.randrange(10**9)}" if pos in positions else word
        for pos, word in enumerate(words)
    ]


def with_typos(
    rng: random.Random, text: str, count: int, alphabet: str = "abcé😀"
) -> str:
    for _ in range(count):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + text[pos + rng.randrange(2) :]
        )
    return text


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER_ASCII))


def edit_distance(left: str, right: str) -> int:
    for _ in range(2):
        prefix_len = len(commonprefix([left, right]))
        left = left[prefix_len:][::-1]
        right = right[prefix_len:][::-1]
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]
