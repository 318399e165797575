"""Shared pieces of the streaming jobs: sources, batch-versioned tables, runs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from salesflow.sources.tables import read_if_exists
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """A stream of the rows of files landing in ``landing`` (partition folders allowed)."""
    r = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.load(landing)


#: Landed files are many and small: few tasks list them, and one task reads many.
SMALL_FILES = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64", "spark.sql.files.openCostInBytes": "65536"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside the ``with`` block."""
    before = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def run_available(writer) -> None:
    """Process everything that has landed, then stop (``availableNow`` trigger)."""
    with settings(SparkSession.active(), SMALL_FILES):
        q = writer.trigger(availableNow=True).start()
        try:
            q.awaitTermination()
        finally:
            if q.isActive:
                q.stop()
    if q.exception() is not None:
        raise q.exception()


class VersionedTable:
    """A table kept as one Parquet folder per version, plus a pointer to the newest.

    Version 0 is the starting state; the micro-batch with id b writes version
    b + 1 from version b, overwriting it if the batch is replayed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def write(self, df: DataFrame, version: int) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(version))
        self.spark.createDataFrame([(version,)], "version bigint").write.mode("overwrite").parquet(
            f"{self.root}/_latest")
        return self.read(version)

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self.path(version))

    def latest_version(self) -> int | None:
        pointer = read_if_exists(self.spark, f"{self.root}/_latest")
        return None if pointer is None else pointer.first()[0]

    def latest(self) -> DataFrame:
        v = self.latest_version()
        if v is None:
            raise FileNotFoundError(f"no version under {self.root}")
        return self.read(v)

    def ensure_initial(self, make: Callable[[], DataFrame]) -> None:
        if self.latest_version() is None:
            self.write(make(), 0)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"
