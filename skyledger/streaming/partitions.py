"""Stream state that a crash can't damage, and the tables built from it.

Stream results here are tables that late data keeps changing, so they cannot
be appended to. Each micro-batch stores its partial results in a folder of its
own, split by the partitions of the result, and never changes an older one.
The partitions that it touches are then built again from the partials of all
micro-batches.

Replays are safe. A micro-batch that failed at any point runs again with the
same rows: it writes its own folder anew and rebuilds the same partitions of the
result, including one that the failure left deleted or half written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.sources import output_root, read_stream, source_tag, state_root, table_path
from skyledger.sources.schemas import SCHEMAS

BATCH_COL = "batch"


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, dict[str, str]]:
    """Folder to watch for table ``name`` under ``data_dir``, with reader options.

    A table stored as a folder of files is watched as is; a table stored as
    one file is watched through its parent folder with a file-name filter.
    """
    path = table_path(data_dir, name)
    files = spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
    leaf = f"{name}.parquet"
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + leaf):
        return data_dir.rstrip("/"), {"pathGlobFilter": leaf}
    return path, {}


def job_locations(spark: SparkSession, table: str, identity: list[str], output_dir: str | None,
                  state_dir: str | None) -> tuple[str, str]:
    """(state folder, output folder) of a maintained table.

    The output folder is named by the job's inputs and parameters
    (``identity``); the state folder by the output folder, so progress is
    never shared between two outputs, and a new output starts from scratch.
    """
    output = f"{output_root(spark, output_dir)}/{table}/{source_tag(*identity)}"
    return f"{state_root(spark, state_dir)}/{table}/{source_tag(output)}", output


def open_stream(spark: SparkSession, source: str, name: str, options: dict[str, str] | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of table ``name``'s files under ``source``, with its declared schema."""
    return read_stream(spark, source, name, max_files_per_trigger, options)


def read_table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def partition_values(values: DataFrame, partition_col: str) -> list:
    """The distinct values of ``partition_col`` in ``values``, gathered as a list.

    Used for the partitions one micro-batch touches: issue months or hash
    buckets, a set bounded by the partitioning (the calendar or the bucket
    count), never by the rows of the batch.
    """
    return sorted(row[0] for row in values.select(partition_col).distinct().collect() if row[0] is not None)


def read_partitions(spark: SparkSession, path: str, partition_col: str, values: DataFrame | list) -> DataFrame | None:
    """Rows of the partitions of ``path`` whose ``partition_col`` is in ``values``.

    ``values`` is a list of partition values or a DataFrame holding them. The
    values become a literal filter on the partition column, so the file index
    lists and reads the touched partitions only; a join with the values would
    scan the whole table, as no dynamic pruning applies to in-memory batches.
    """
    table = read_table_or_none(spark, path)
    if table is None:
        return None
    keys = partition_values(values, partition_col) if isinstance(values, DataFrame) else list(values)
    return table.where(F.col(partition_col).isin(keys))


def overwrite_partitions(df: DataFrame, path: str, partition_col: str, gathered: bool = False) -> None:
    """Replace the partitions present in ``df`` at ``path``, leaving the others as they are.

    Rows are gathered by partition, so small partitions become one file each;
    adaptive execution splits a large one over several tasks. Rows that are
    ``gathered`` by partition already are written as they lie.
    """
    (
        (df if gathered else df.hint("rebalance", F.col(partition_col)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def store_batch(spark: SparkSession, path: str, partition_col: str, partials: DataFrame, batch_id: int) -> list:
    """Keep a micro-batch's ``partials`` under ``path``; returns the partition values it touches.

    Running the same micro-batch again replaces what it stored before.
    """
    folder = f"{path}/{BATCH_COL}={batch_id}"
    (
        partials.hint("rebalance", F.col(partition_col))
        .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(partition_col).parquet(folder)
    )
    stored = read_table_or_none(spark, folder)
    return [] if stored is None else partition_values(stored, partition_col)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None) -> StreamingQuery:
    """Process everything available now through ``handler``, then stop.

    Progress lives at ``checkpoint``; a later run resumes after the last
    committed micro-batch.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
