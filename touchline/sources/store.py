"""Written tables: results that later steps read back instead of recomputing."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back (lineage cut).

    Column order is kept even when partition columns are moved to the path.
    """
    columns = df.columns
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*columns)
