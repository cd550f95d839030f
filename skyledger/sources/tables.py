"""Reading input tables and publishing results as tables.

Inputs live as Parquet under one data folder, one dataset per table
(``<data_dir>/<name>.parquet``, a file or a folder of files). Results are
written as Parquet-backed catalog tables so that other jobs and sessions can
read them by name.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of input table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None,
                options: dict[str, str] | None = None) -> DataFrame:
    """Streaming read of an input table's files with its declared schema.

    ``source`` is a folder where new Parquet files of the table land;
    ``options`` are extra file-source options (such as ``pathGlobFilter``).
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.parquet(source)


def output_root(spark: SparkSession, output_dir: str | None = None) -> str:
    """Folder where published tables live: the given one, else the warehouse."""
    if output_dir:
        return output_dir.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def state_root(spark: SparkSession, state_dir: str | None = None) -> str:
    """Shared folder for stream progress and merge state.

    Uses ``spark.checkpoint.dir`` when the cluster names one, else a folder
    under the warehouse.
    """
    if state_dir:
        return state_dir.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return output_root(spark) + "/_state"


def source_tag(*parts: str) -> str:
    """Short stable tag that tells state of different inputs apart."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]


def publish_table(df: DataFrame, name: str, location: str, partition_by: list[str] | None = None,
                  bucket_by: tuple[int, list[str]] | None = None) -> DataFrame:
    """Publish ``df`` as the new content of catalog table ``name`` and read it back.

    Every run writes a folder of its own under ``location``; only then is the
    name pointed to it. Results built on an earlier run therefore stay readable,
    in this and in other sessions, and a run that fails changes nothing. Folders
    of earlier runs are never deleted here: remove those that no reader needs
    any more with the storage's own retention rules.

    With ``partition_by`` that holds only for files: Spark looks up partitions by
    the table's name when a query runs, so earlier results follow the new run.

    ``bucket_by`` (a number of buckets and their columns) stores rows such that
    tables bucketed alike join on these columns without a shuffle.
    """
    spark = df.sparkSession
    run = f"run_{datetime.now(timezone.utc):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
    writer = df.write.format("parquet").option("path", f"{location.rstrip('/')}/{run}")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        number, columns = bucket_by
        writer = writer.bucketBy(number, *columns).sortBy(*columns)
    latest = f"{name}_{run}"
    writer.saveAsTable(latest)
    if not spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {latest} RENAME TO {name}")
        return spark.table(name)
    before, now = _details(spark, name), _details(spark, latest)
    shape = ("Num Buckets", "Bucket Columns", "Sort Columns")
    if not partition_by and spark.table(name).schema == spark.table(latest).schema and all(before.get(k) == now.get(k) for k in shape):
        # one step, so that no reader misses the table
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{now['Location']}'")
        spark.sql(f"DROP TABLE {latest}")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE {name}")
        spark.sql(f"ALTER TABLE {latest} RENAME TO {name}")
    return spark.table(name)


def _details(spark: SparkSession, name: str) -> dict[str, str]:
    """What the catalog knows of ``name``, which must be a table of files that dropping it leaves in place."""
    details = {row.col_name: row.data_type for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    if details["Type"] != "EXTERNAL":
        raise ValueError(f"{name} is not a table of files outside the catalog; choose another name")
    return details


def register_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Make the Parquet dataset at ``location`` readable by ``name`` and return it.

    A former registration of ``name`` for another location is replaced; its
    files stay. A table whose files the catalog itself manages is never replaced.
    """
    if spark.catalog.tableExists(name):
        if _details(spark, name)["Location"].split(":")[-1].strip("/") != location.split(":")[-1].strip("/"):
            spark.sql(f"DROP TABLE {name}")
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=location, source="parquet")
    spark.catalog.refreshTable(name)
    if any(column.isPartition for column in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)
    return spark.table(name)
