"""Read and write delimited text files with lossless round trips."""

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    regexp_replace,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from kinledger.functions.temporal import as_instant, from_instant

# Columns that `Dialect.parse` populates for corrupt records.
RAW_TEXT, FILE_NAME = "_raw_text", "_file_name"

# Quoting follows RFC 4180. Null is an empty field and an empty string is "". Timestamps include their UTC offset,
# since the repeated hour at the end of daylight saving time would otherwise be ambiguous.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxxxx",
    "enableDateTimeParsingFallback": False,
}


@dataclass(frozen=True)
class Dialect:
    """CSV format for a directory of UTF-8 part files, each with a header and with timestamps in `time_zone`.

    Writes use the `compression` codec, such as 'gzip'. Reads infer the codec from each file's extension.
    """

    separator: str = ","
    time_zone: str = "UTC"
    compression: str = "none"

    def _options(self, **overrides) -> dict:
        return (
            _CSV_OPTIONS
            | {"sep": self.separator, "timeZone": self.time_zone}
            | overrides
        )

    def write(
        self, df: DataFrame, path: str, order_by: Sequence = ()
    ) -> tuple[int, str]:
        """Write to a new directory and return the record count and checksum, both computed during the write.

        If `order_by` is given, reading the part files in file name order yields globally sorted rows.
        """
        metrics = Observation()
        ordered = df.orderBy(*order_by) if order_by else df
        observed = ordered.observe(
            metrics,
            count("*").alias("records"),
            table_checksum(df.columns).alias("checksum"),
        )
        tz_aware = observed.withColumns(
            {name: as_instant(col(name)) for name in _timestamp_columns(df.schema)}
        )
        tz_aware.write.options(**self._options(compression=self.compression)).csv(path)
        return metrics.get["records"], metrics.get["checksum"]

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read files produced by `write`, failing on any record that does not match the schema."""
        return self._load(spark, path, schema, mode="FAILFAST")

    def parse(
        self, spark: SparkSession, path: str, schema: StructType, **options
    ) -> DataFrame:
        """Parse possibly malformed files into one row per record.

        Materialize all columns of the result, or Spark validates only those that are used.

        Records with the wrong field count or a type mismatch have `RAW_TEXT` and `FILE_NAME` set. So does a header that
        does not match the schema, since the fields below it cannot be trusted.
        """
        read_schema = StructType([*schema, StructField(RAW_TEXT, StringType())])
        records = self._load(
            spark,
            path,
            read_schema,
            header=False,
            columnNameOfCorruptRecord=RAW_TEXT,
            **options
        )
        source_file = when(col(RAW_TEXT).isNotNull(), col("_metadata.file_name"))
        annotated = records.withColumns(
            {
                RAW_TEXT: regexp_replace(RAW_TEXT, r"^\n+|\n\z", ""),
                FILE_NAME: source_file,
            }
        )
        return annotated.filter(
            ~col(RAW_TEXT).eqNullSafe(self.separator.join(schema.names))
        )

    def _load(
        self, spark: SparkSession, path: str, schema: StructType, **options
    ) -> DataFrame:
        ts_cols = _timestamp_columns(schema)
        tz_schema = StructType(
            [
                StructField(
                    f.name, TimestampType() if f.name in ts_cols else f.dataType
                )
                for f in schema
            ]
        )
        # An empty field is null regardless of `nullValue`; the default would also turn empty strings into null.
        reader = spark.read.options(
            **self._options(multiLine=True, nullValue=uuid4().hex, **options)
        )
        return reader.csv(path, tz_schema).withColumns(
            {name: from_instant(col(name)) for name in ts_cols}
        )


def table_checksum(columns: Sequence[str]) -> Column:
    """Return an order-independent checksum: the sum of the 64-bit row hashes, as a string.

    It detects accidental corruption, not tampering. Spark's hash skips nulls, so null indicators are hashed as well.
    """
    row_hash = xxhash64(*columns, *map(isnull, columns))
    return coalesce(F.sum(row_hash.cast("decimal(20)")).cast("string"), lit("0"))


def _timestamp_columns(schema: StructType) -> list[str]:
    return [
        field.name for field in schema if isinstance(field.dataType, TimestampNTZType)
    ]
