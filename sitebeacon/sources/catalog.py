"""Register output tables in the session catalog. Only table definitions are replaced; data is never modified."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from sitebeacon.functions.text import sql_literal


def show_folder(
    spark: SparkSession, name: str, schema: str, file_format: str, folder: str
) -> None:
    """Register `folder` as the external table `name`, with exactly the columns in `schema`."""
    location = sql_literal(folder)
    if spark.catalog.tableExists(name):
        require_external_or_absent(spark, name)
        if spark.table(name).schema == StructType.fromDDL(schema):
            spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} ({schema}) USING {file_format} LOCATION {location}")


def require_external_or_absent(spark: SparkSession, name: str) -> None:
    """Raise if `name` exists and is not an external table, since dropping it could delete data."""
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{name} exists and is no external table, so it is not replaced."
        )
