"""Small input tables made of the columns that a test cares about; all others are null."""

from skyledger.sources.schemas import SCHEMAS


def write_tables(spark, folder, **tables):
    """Write each named table's rows, given as dicts, under ``folder``; tables not named are empty."""
    for name, schema in SCHEMAS.items():
        rows = [tuple(row.get(column) for column in schema.names) for row in tables.get(name, [])]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder
