import random
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from kinledger.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import frame, keeps_clashing_columns, with_clashing_columns


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert (
            row.slot == len(shards[row.shard])
            and row.size == len((row.text or "").encode()) + 8
        )
        shards[row.shard].append(row)
    return shards


def test_shards_are_balanced_with_many_duplicate_texts(spark):
    rng = random.Random(1)
    rows = [
        (n, "copy " * 9 if n % 3 == 0 else f"{n}" + "é" * rng.randrange(40))
        for n in range(6000)
    ]
    sharded = assign_shards(
        frame(spark, rows), 7, tolerance=0.004, task_bytes=10_000
    ).collect()
    sizes = [
        sum(row.size for row in shard) for shard in group_by_shard(sharded).values()
    ]
    assert sorted(row[:2] for row in sharded) == rows
    assert len(sizes) == 7 and all(
        abs(size * 7 / sum(sizes) - 1) <= 0.004 for size in sizes
    )


@pytest.mark.parametrize("repeated", [(7, "one row, over and over"), (None, None)])
def test_duplicate_rows_are_distributed_across_shards_and_tasks(spark, repeated):
    rows = [
        repeated if doc_id % 3 == 0 else (doc_id, f"text {doc_id}")
        for doc_id in range(6000)
    ]
    sharded = assign_shards(
        with_clashing_columns(frame(spark, rows)), 12, tolerance=0.01
    )
    sharded = sharded.withColumn("task", spark_partition_id()).collect()
    assert Counter(row[:2] for row in sharded) == Counter(
        rows
    ) and keeps_clashing_columns(sharded)
    sizes = [
        sum(row.size for row in shard) for shard in group_by_shard(sharded).values()
    ]
    assert len(sizes) == 12 and all(
        abs(size * 12 / sum(sizes) - 1) <= 0.01 for size in sizes
    )
    assert len({row.task for row in sharded if row[:2] == repeated}) >= 3


def test_written_shards_are_sorted_and_balanced_with_skewed_key(spark, tmp_path):
    ids = sorted(
        {sign * n**7 for n in range(500) for sign in (-1, 1)} | {-(2**63), 2**63 - 1}
    )
    documents = frame(spark, [(doc_id, "text") for doc_id in ids])
    write_shards(
        assign_shards(documents, 3, [col("doc_id")], tolerance=0),
        str(tmp_path / "shards"),
    )
    files = [
        sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        for shard in range(3)
    ]
    stored = [
        [
            doc_id
            for path in paths
            for doc_id in pq.ParquetFile(path).read()[0].to_pylist()
        ]
        for paths in files
    ]
    assert sum(stored, []) == ids and list(map(len, stored)) == [334, 333, 334]


def test_shards_match_global_sort_split_evenly_by_bytes(spark):
    rng = random.Random(2)
    rows = sorted(
        (doc_id, "é" * rng.randrange(300))
        for doc_id in rng.sample(range(-(10**9), 10**9), 3000)
    )
    sharded = assign_shards(
        frame(spark, rows), 7, [col("doc_id")], tolerance=0, task_bytes=50_000
    ).collect()
    shards = list(group_by_shard(sharded).values())
    assert [row[:2] for shard in shards for row in shard] == rows
    byte_offsets = [0, *accumulate(len(text.encode()) + 8 for _, text in rows)]
    for shard_index, boundary in enumerate(accumulate(map(len, shards[:-1])), 1):
        assert (
            byte_offsets[boundary - 1]
            <= byte_offsets[-1] * shard_index / 7
            <= byte_offsets[boundary + 1]
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (None, None),
        (3, "b"),
        (3, "b"),
        (4, "x" * 2_000_000),
    ]
    sharded = assign_shards(
        with_clashing_columns(frame(spark, rows), "size", "shard"), 24
    ).collect()
    assert Counter(row[:2] for row in sharded) == Counter(
        rows
    ) and keeps_clashing_columns(sharded)
    assert set(group_by_shard(sharded)) <= set(range(24))
    assert len({row.shard for row in sharded if row.doc_id == 3}) == 1


def test_handles_empty_table(spark):
    assert assign_shards(frame(spark, []), 24).collect() == []
