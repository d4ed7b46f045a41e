"""Where jobs publish tables: a folder of Parquet tables or a JDBC database.

Both targets offer the same three operations, so a job can load the same tables into a
data lake folder or into a relational database:

* ``append(df, name)`` -- add rows, creating the table if absent;
* ``replace(df, name)`` -- drop the table's rows and reload it in full;
* ``read(spark, name)`` -- the table as stored.

JDBC writes go through Spark's JDBC writer, one connection per task; ``num_partitions``
caps the number of concurrent connections so a database is not flooded by a large cluster.
Only the write itself is that narrow; the rows are computed before, in as many tasks as they need.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class ParquetTarget:
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def append(self, df: DataFrame, name: str) -> None:
        df.write.mode("append").parquet(self.path(name))

    def replace(self, df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").parquet(self.path(name))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name))


@dataclass(frozen=True)
class JdbcTarget:
    url: str
    properties: dict = field(default_factory=dict)
    num_partitions: int = 8

    def _writer(self, df: DataFrame, mode: str):
        return (
            df.repartition(self.num_partitions)
            .write.mode(mode)
            .format("jdbc")
            .option("url", self.url)
            .options(**self.properties)
        )

    def append(self, df: DataFrame, name: str) -> None:
        self._writer(df, "append").option("dbtable", name).save()

    def replace(self, df: DataFrame, name: str) -> None:
        # truncate keeps the table definition (types, keys) when the database allows it
        self._writer(df, "overwrite").option("dbtable", name).option("truncate", "true").save()

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.format("jdbc").option("url", self.url).options(**self.properties).option("dbtable", name).load()
