"""Writers for Spark catalog tables and new Parquet tables."""

from pyspark.sql import DataFrame


def append_to_table(df: DataFrame, table: str) -> DataFrame:
    """Append to a catalog table, creating it if it does not exist, and return the full table."""
    spark = df.sparkSession
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({df.schema.toDDL()}) USING parquet",
        args={"name": table},
    )
    df.select(*spark.table(table).columns).write.insertInto(table)
    return spark.table(table)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a new Parquet table, optionally partitioned by ``partition_by``, and read it back."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
