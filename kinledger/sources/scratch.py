"""Stage intermediate results on shared storage so that they survive executor loss."""

import tempfile
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from kinledger.sources.files import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to the system temp directory only in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def create_session_folder(spark: SparkSession) -> ManagedFolder:
    """Create a directory on shared storage that is deleted when the Spark application exits."""
    folder = ManagedFolder(spark, get_checkpoint_dir(spark), "kinledger")
    folder.remove_on_exit()
    return folder


class Scratch:
    """Staging area for truncating lineage or reusing a computed result. Exiting a `with` block deletes its tables."""

    def __init__(self, spark: SparkSession, **parquet_options):
        self._spark = spark
        self._parquet_options = parquet_options
        self._folder = create_session_folder(spark)
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.discard()

    def stage(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back, enabling column pruning and accurate optimizer size statistics."""
        path = f"{self._folder.path}/stage-{next(self._numbers)}"
        df.write.options(**self._parquet_options).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def discard(self) -> None:
        """Delete the staged tables, invalidating any DataFrames that read them."""
        self._folder.remove()
