"""Read the source tables of a casework system."""

import math
import posixpath
from collections.abc import Callable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from kinledger.lineage import ResultCache, record_reads
from kinledger.sources.files import FileSystemClient, fingerprint_path
from kinledger.sources.literals import empty_frame
from kinledger.sources.schemas import SCHEMAS

Origin = str | DataFrame | Callable[[], str | DataFrame]


class SourceError(ValueError):
    """Raised when a table is unknown, is not allowed or does not match its declared schema."""


class Sources:
    """Source tables by name, always read with their declared schema to avoid schema inference and drift.

    A table is given as the path of a file or folder in `file_format` (parquet, orc or newline-delimited json), or as a
    DataFrame from any other source, such as a catalog table or a partitioned JDBC read. It can also be a callable that
    returns either, which is evaluated lazily on first use.

    `tokens` are caller-supplied table versions, such as a log offset or a change counter. Capture them before reading
    the data: a table with an unchanged token is assumed to be unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, Origin],
        file_format: str = "parquet",
        tokens: Mapping[str, str | None] | None = None,
    ):
        if unknown := sorted({*tables, *(tokens or ())} - set(SCHEMAS)):
            raise SourceError(f"no schema is declared for {', '.join(unknown)}")
        self.spark = spark
        self.tokens = {
            table: token for table, token in (tokens or {}).items() if token is not None
        }
        self._tables = dict(tables)
        self._formats = dict.fromkeys(SCHEMAS, file_format)
        self._size_bounds: dict[str, Callable[[], float]] = {}
        self._files = FileSystemClient(spark)
        self._once = ResultCache()

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> "Sources":
        """Create sources from tables stored as `<folder>/<table>.<file_format>`."""
        return cls(
            spark,
            {
                table: posixpath.join(folder, f"{table}.{file_format}")
                for table in SCHEMAS
            },
            file_format,
        )

    @classmethod
    def empty(cls, spark: SparkSession) -> "Sources":
        """Create sources in which every table is empty, which is enough to resolve any dataset's schema."""
        sources = cls(
            spark, {table: partial(_empty_table, spark, table) for table in SCHEMAS}
        )
        sources._size_bounds = dict.fromkeys(SCHEMAS, lambda: 0)
        return sources

    def replace(
        self,
        tables: Mapping[str, Origin],
        file_format: str | None = None,
        tokens: Mapping[str, str | None] | None = None,
    ) -> "Sources":
        """Return a copy with the given tables overridden, optionally with their own format and tokens."""
        tokens = self.tokens | dict.fromkeys(tables) | dict(tokens or {})
        sources = Sources(self.spark, {**self._tables, **tables}, tokens=tokens)
        sources._formats = self._formats | (
            dict.fromkeys(tables, file_format) if file_format else {}
        )
        sources._size_bounds = {
            table: bound
            for table, bound in self._size_bounds.items()
            if table not in tables
        }
        return sources

    def narrowed(self, tables: Mapping[str, Origin]) -> "Sources":
        """Return a copy with the given tables replaced by subsets, keeping the original sizes as upper bounds."""
        sources = self.replace(tables)
        sources._size_bounds |= {table: partial(self.size, table) for table in tables}
        return sources

    def guarded(self, guard: Callable[[str], None]) -> "Sources":
        """Return a copy that calls `guard` with each table's name before its first use."""

        def resolve_with_guard(table: str) -> str | DataFrame:
            guard(table)
            return self._origin(table)

        sources = self.replace({})
        sources._tables = {
            table: partial(resolve_with_guard, table) for table in self._tables
        }
        return sources

    def _origin(self, table: str) -> str | DataFrame:
        if table not in self._tables:
            raise SourceError(f"{table} is not among the sources")
        origin = self._tables[table]
        return self._once(("origin", table), origin) if callable(origin) else origin

    def __getitem__(self, table: str) -> DataFrame:
        """Read a table. The file listing is cached, so all readers see the same files even if more arrive later."""

        def load_table() -> DataFrame:
            origin = self._origin(table)
            if isinstance(origin, DataFrame):
                return origin.to(StructType.fromDDL(SCHEMAS[table]))
            return self.spark.read.load(
                origin, self._formats[table], SCHEMAS[table], mode="FAILFAST"
            )

        record_reads([table])
        return self._once(("rows", table), load_table)

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's existing and newly arriving files as a stream. A streaming DataFrame is passed through."""
        origin = self._origin(table)
        if isinstance(origin, DataFrame):
            return self[table]
        if self._files.is_file(origin):
            # The streaming file source requires a directory or a glob, so turn a single file's path into a glob.
            origin = f"{origin[:-1]}[{origin[-1]}]"
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        return self.spark.readStream.load(
            origin, self._formats[table], SCHEMAS[table], mode="FAILFAST", **options
        )

    def size(self, table: str) -> float:
        """Return the table's size on disk in bytes. A DataFrame's size is unknown and is treated as infinite."""

        def compute_size() -> float:
            origin = self._origin(table)
            return (
                math.inf if isinstance(origin, DataFrame) else self._files.size(origin)
            )

        return self._once(("size", table), self._size_bounds.get(table, compute_size))

    def version(self, table: str) -> str | None:
        """Return the table's token, falling back to its file fingerprint (cached on first call), then to None."""

        def compute_fingerprint() -> str | None:
            origin = self._origin(table)
            return (
                None
                if isinstance(origin, DataFrame)
                else fingerprint_path(self.spark, origin)
            )

        return (
            self.tokens[table]
            if table in self.tokens
            else self._once(("version", table), compute_fingerprint)
        )

    def require_declared_columns(self, table: str) -> None:
        """Raise if a declared column or nested field is missing, since it would otherwise be read as all nulls.

        JSON sources always pass, because JSON documents omit unused fields.
        """
        origin = self._origin(table)
        if not isinstance(origin, DataFrame):
            if self._formats[table] == "json":
                return
            origin = self.spark.read.load(origin, self._formats[table])
        present = set(_field_paths(origin.schema))
        if missing := [
            path
            for path in _field_paths(StructType.fromDDL(SCHEMAS[table]))
            if path not in present
        ]:
            raise SourceError(f"{table} lacks {', '.join(missing)}")


def _empty_table(spark: SparkSession, table: str) -> DataFrame:
    return empty_frame(spark, StructType.fromDDL(SCHEMAS[table]))


def _field_paths(data_type: DataType, prefix: str = "") -> Iterator[str]:
    if isinstance(data_type, ArrayType):
        yield from _field_paths(data_type.elementType, prefix)
    elif isinstance(data_type, StructType):
        for field in data_type:
            path = prefix + field.name.lower()
            yield path
            yield from _field_paths(field.dataType, f"{path}.")
