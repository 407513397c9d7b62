"""Register Parquet directories in the Spark catalog. The tables are external, so dropping one deletes no data."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# Table property that stores the root path of the warehouse that owns the table.
OWNER_PROPERTY = "calibrant.root"


class TableNameConflictError(Exception):
    """Raised when the name is already used by a catalog table that no warehouse registered."""


def literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def get_table_owner(spark: SparkSession, table_name: str) -> str | None:
    """Return the root path of the warehouse that registered the table, or None if there is none."""
    if not spark.catalog.tableExists(table_name):
        return None
    return dict(spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect()).get(
        OWNER_PROPERTY
    )


def create_schema(spark: SparkSession, schema_name: str, root: str) -> None:
    location_literal = literal(f"{root}/catalog/{schema_name}")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema_name} LOCATION {location_literal}")


def replace_view(spark: SparkSession, view_name: str, query: str) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")


def register_external_table(
    spark: SparkSession, table_name: str, schema: StructType, location: str, root: str
) -> None:
    """Register all files under ``location`` as ``SCHEMA.NAME``. Repointing it is atomic unless its columns change."""
    owner = get_table_owner(spark, table_name)
    if (
        owner == root
        and spark.table(table_name).schema.simpleString() == schema.simpleString()
    ):
        spark.sql(f"ALTER TABLE {table_name} SET LOCATION {literal(location)}")
        return
    if owner:
        spark.sql(f"DROP TABLE {table_name}")
    elif spark.catalog.tableExists(table_name):
        if spark.catalog.getTable(table_name).tableType != "VIEW":
            raise TableNameConflictError(table_name)
        spark.sql(f"DROP VIEW {table_name}")
    create_schema(spark, table_name.partition(".")[0], root)
    spark.sql(
        f"""CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet OPTIONS (recursiveFileLookup true)
        LOCATION {literal(location)} TBLPROPERTIES ({literal(OWNER_PROPERTY)} = {literal(root)})"""
    )
