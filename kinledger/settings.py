"""Spark session configuration, and the size thresholds for choosing between small-table and large-table plans."""

from collections.abc import Mapping
from dataclasses import dataclass, fields
from typing import Self

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

from kinledger.functions.text import camel_case

# None of these affect results. Values passed to spark-submit take precedence.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets a partitioned write skip the sort when a task writes to only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Wide datasets compile several hundred classes and are replanned after each stage; these reduce that overhead.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Write options for stored and staged tables. Text takes twice the space with Snappy, Spark's default codec.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": 7}


@dataclass(frozen=True)
class NumericSessionConfig:
    """Numeric settings whose defaults can be overridden on the session as `spark.kinledger.<nameInCamelCase>`."""

    @classmethod
    def of(cls, spark: SparkSession) -> Self:
        overrides = {
            field: spark.conf.get(f"spark.kinledger.{camel_case(field.name)}", None)
            for field in fields(cls)
        }
        return cls(
            **{
                field.name: field.type(value)
                for field, value in overrides.items()
                if value is not None
            }
        )


@dataclass(frozen=True)
class Limits(NumericSessionConfig):
    """Broadcast and skew thresholds. These do not affect results."""

    # A source table up to this size on disk may be broadcast, and is too small to contain a skewed key.
    small_table_bytes: int = 16 * 1024 * 1024
    # A key with more rows than this is treated as skewed and spread across tasks.
    heavy_key_rows: int = 100_000
    # An ID list with a known row count up to this threshold is broadcast.
    broadcast_ids: int = 5_000_000


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the library defaults, overridden by the launcher's settings and then by `settings`."""
    overrides = list((settings or {}).items())
    # The launcher's settings only become visible once the JVM is attached.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    for name, value in SESSION_DEFAULTS.items():
        conf.setIfMissing(name, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
