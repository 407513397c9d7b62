"""Publish a warehouse as twenty persistent catalog tables and views for other sessions and tools to query."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calibrant.jobs.build import (
    DATA_DICTIONARY,
    PUBLISHED,
    PUBLISHED_SOURCES,
    build_models,
    register_names,
)
from calibrant.jobs.concurrency import collect_results, submit
from calibrant.operators.shaping import explode_variants, union_all
from calibrant.plans.models.settings import update_settings, load_settings
from calibrant.sources.schemas import LEDGER_EXTRA_COLUMNS, LOG_SCHEMAS
from calibrant.sources.warehouse import Sources, Warehouse, catalog_name, source_address


def publish_warehouse(target: Warehouse) -> DataFrame:
    """Rebuild the three materialized models, register all tables and views, and return the stored data dictionary.

    The initial tables of ``target`` are copied in unless it already has its own rows for them, so no
    catalog entry depends on another directory and a rerun copies nothing. No documents are extracted.
    """
    spark, standalone = target.spark, Warehouse(target.spark, target.root)
    import_sources(target, standalone)
    # An empty log writes no files from which to infer its schema.
    empty_logs = {name: target[name] for name in LOG_SCHEMAS if name not in standalone}
    standalone = Warehouse(spark, target.root, empty_logs)
    update_settings(standalone, *load_settings(target))
    build_models(standalone, extractor=None)
    register_names(standalone)
    return standalone.replace_table(
        *DATA_DICTIONARY, data_dictionary(spark.newSession())
    )


def import_sources(sources: Sources, target: Warehouse) -> None:
    """Copy missing source tables into the warehouse as is, including duplicate rows."""

    def copy_table(name: str) -> None:
        df = sources[name]
        if name in LOG_SCHEMAS:
            target.log(name).append(df.toDF(*map(str.upper, df.columns)))
        else:
            target.table(*source_address(name)).append(df)

    missing_tables = [name for name in PUBLISHED_SOURCES if name not in target]
    with ThreadPoolExecutor(len(PUBLISHED_SOURCES)) as pool:
        futures = {
            name: submit(pool, target.spark, copy_table, name)
            for name in missing_tables
        }
    collect_results(futures, "Not copied")


def data_dictionary(spark: SparkSession) -> DataFrame:
    """Return one row per column of each published object in the session's catalog. Each object is scanned once."""

    def profile_table(name: str) -> DataFrame:
        df = spark.table(name).drop(*LEDGER_EXTRA_COLUMNS)
        null_counts = [
            F.count_if(F.col(f"`{column}`").isNull()) for column in df.columns
        ]
        counts = df.agg(
            F.count("*").alias("rows"), F.array(*null_counts).alias("nulls")
        )
        object_kind = F.lit(
            "view" if spark.catalog.getTable(name).tableType == "VIEW" else "table"
        )
        column_profiles = {
            column: {
                "object_kind": object_kind,
                "data_type": F.lit(data_type),
                "row_count": F.col("rows"),
                "null_count": F.col("nulls")[index],
            }
            for index, (column, data_type) in enumerate(df.dtypes)
        }
        schema_name, object_name = map(F.lit, name.split("."))
        return counts.select(
            schema_name.alias("schema_name"),
            object_name.alias("object_name"),
            explode_variants("column_name", column_profiles),
        )

    return union_all(profile_table(catalog_name(address)) for address in PUBLISHED)
