"""Bronze and Silver tables stored as Parquet folders partitioned by ``dt``, in versions.

Loads add files and never rewrite stored ones.  Repairs publish a version with new files,
which readers and later loads then use; the old files stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from quoteflow.sources.versions import Version, VersionedTable

#: Order of rows within a date.
BRONZE_ORDER = ("event_id",)
SILVER_ORDER = ("symbol", "ingested_at")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the path's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table; a table that does not exist yet reads as empty."""
    if schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def filled_parts(stored: DataFrame) -> int:
    """How many parts of stored Parquet rows hold any.

    Spark cuts large files into parts, but a row group is read by one task; the other parts are
    empty.  Only the files' footers are read.
    """
    return stored.select(F.spark_partition_id()).distinct().count()


def dealt(stored: DataFrame, parts: int | None = None) -> DataFrame:
    """Rows stored in fewer ``parts`` than the session has cores, dealt over the cores; others as they are.

    Parsing a message costs many times what moving it does, and a small log may be one part.  A
    large log has more parts than cores and is parsed where it is read.
    """
    cores = stored.sparkSession.sparkContext.defaultParallelism
    parts = stored.rdd.getNumPartitions() if parts is None else parts
    return stored if parts >= cores else stored.hint("rebalance")


def bronze_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, BRONZE_SCHEMA)


def silver_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, SILVER_SCHEMA)


def _read_current(table: VersionedTable) -> DataFrame:
    """A table's current version; a Parquet folder or file without versions is read as it is."""
    return table.read() if table.exists() else read_table(table.spark, table.path, table.schema)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    return _read_current(bronze_table(spark, path))


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return _read_current(silver_table(spark, path))


def create_table_if_absent(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty table, unless one exists.

    A file without rows, under an early date, gives the schema to readers that infer it,
    such as a view defined before the first load.
    """
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).drop("dt").write.mode("ignore").parquet(f"{path}/dt=1970-01-01/write=none")
        VersionedTable(spark, path, schema).publish(Version(1))


def append_bronze(df: DataFrame, path: str, observation: Observation | None = None) -> None:
    """Append rows to Bronze, partitioned by ``dt``, keys in order within a date."""
    bronze_table(df.sparkSession, path).append(df, BRONZE_ORDER, observation)


def append_silver(df: DataFrame, path: str, observation: Observation | None = None) -> None:
    """Append rows to Silver, partitioned by ``dt`` and clustered by symbol and time."""
    silver_table(df.sparkSession, path).append(df, SILVER_ORDER, observation)
