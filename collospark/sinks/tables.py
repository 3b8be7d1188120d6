"""Tables kept in hash buckets of a key.

Rows with equal keys lie in the same bucket, sorted, so looking up one key
reads one bucket, and a join or aggregation on the key does not shuffle the
table.  The files lie in a folder of the caller's choice; a session that did
not write them opens them with ``open_bucketed``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BUCKETS = 64


def write_bucketed(rows: DataFrame, name: str, path: str, key: str, order: Sequence[str] = (),
                   buckets: int = BUCKETS) -> DataFrame:
    """Write ``rows`` to the new table ``name`` in folder ``path`` and return the table.

    Buckets are sorted by ``key`` and then by ``order``.
    """
    (rows.repartition(buckets, key).write.format("parquet").option("path", path)
     .bucketBy(buckets, key).sortBy(key, *order).saveAsTable(name))
    return rows.sparkSession.table(name)


def open_bucketed(spark: SparkSession, name: str, path: str, schema: StructType, key: str,
                  order: Sequence[str] = (), buckets: int = BUCKETS) -> DataFrame:
    """Name a table that an earlier session wrote to ``path`` with the same key, order and buckets."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    ordered = ", ".join(f"`{c}`" for c in (key, *order))
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY ({ordered}) "
              f"INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(name)
