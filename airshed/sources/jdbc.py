"""Result tables in a database reached through JDBC (PostgreSQL in
production; any JDBC database works, e.g. embedded Derby in tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class JdbcStore:
    """Replace and read tables of one database.

    ``replace`` uses Spark's JDBC writer in overwrite mode with ``truncate``
    so the table definition (and its grants) survive; each table is replaced
    in its own transaction-less write, so unlike :class:`TableStore` a set of
    tables is not switched atomically.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                 batch_size: int = 10000, write_partitions: int = 8):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.batch_size = batch_size
        self.write_partitions = write_partitions

    def replace(self, name: str, df: DataFrame) -> None:
        # Bound the connections to the database, not the tasks that compute the rows.
        (df.repartition(self.write_partitions).write.format("jdbc")
         .option("url", self.url).option("dbtable", name)
         .option("truncate", "true").option("batchsize", str(self.batch_size))
         .options(**self.properties).mode("overwrite").save())

    def replace_all(self, tables: dict[str, DataFrame]) -> None:
        for name, df in tables.items():
            self.replace(name, df)

    def read(self, name: str) -> DataFrame:
        return (self.spark.read.format("jdbc").option("url", self.url)
                .option("dbtable", name)
                .options(**self.properties).load())
