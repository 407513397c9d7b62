"""Build all eleven models in dependency order."""

from collections.abc import Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calibrant.jobs.concurrency import collect_results, submit
from calibrant.jobs.extraction import run_extraction
from calibrant.jobs.merging import merge_new_loads
from calibrant.operators.shaping import union_with_label
from calibrant.plans.documents.prompts import BATCH_LIMIT, Extractor
from calibrant.plans.models.catalog import (
    INCREMENTAL,
    MODELS,
    TABLE,
    VIEW,
    Model,
    address_of,
    build_model_catalog,
    publish_model,
)
from calibrant.plans.models.lasting_views import build_view_definitions
from calibrant.plans.models.settings import load_settings
from calibrant.sources.names import replace_view
from calibrant.sources.schemas import LEDGER, LOG_SCHEMAS, SCHEMAS, SEED_SCHEMAS, TEXTS
from calibrant.sources.warehouse import (
    ANALYTICS,
    Warehouse,
    catalog_name,
    source_address,
)

PUBLISHED_SOURCES = (*LOG_SCHEMAS, TEXTS, *SEED_SCHEMAS, LEDGER)
PUBLISHED = tuple(
    dict.fromkeys([*map(source_address, PUBLISHED_SOURCES), *map(address_of, MODELS)])
)
VIEWS = {address_of(name) for name, model in MODELS.items() if model.stored_as == VIEW}
# A warehouse is considered published if its data dictionary table exists.
DATA_DICTIONARY = (ANALYTICS, "data_dictionary")


def build_models(
    target: Warehouse,
    extractor: Extractor | None,
    limit: int | None = BATCH_LIMIT,
    now: datetime | None = None,
    models: Mapping[str, Model] | None = None,
) -> dict[str, DataFrame]:
    """Merge new loads, publish the views, append one batch to the ledger and overwrite the tables.

    Returns the rows written to each materialized model. Each model waits only for its own inputs, so the
    milestones build concurrently with LLM extraction. A failed model blocks only its downstream
    models, and the errors are raised together at the end. Loads merged by an earlier build are not
    reread. Without an extractor the ledger is left unchanged. A dry run, which is initialized from
    tables stored elsewhere, registers nothing in Spark's catalog.
    """
    models = models or build_model_catalog(load_settings(target))
    futures: dict[str, Future[DataFrame]] = {}

    def build_model(name: str, model: Model, upstream: list[Future]) -> DataFrame:
        for future in upstream:
            future.result()
        for log in LOG_SCHEMAS.keys() & model.inputs:
            merge_new_loads(target, log)
        if model.stored_as == INCREMENTAL:
            return (
                run_extraction(target, extractor, limit, now)
                if extractor
                else target.ledger.read().limit(0)
            )
        return publish_model(target, name, model)

    with ThreadPoolExecutor(len(models)) as pool:
        for name, model in models.items():
            upstream = [
                futures[input_name]
                for input_name in model.inputs
                if input_name in models
            ]
            futures[name] = submit(
                pool, target.spark, build_model, name, model, upstream
            )
    results = collect_results(futures, "Not built")
    _register_build(target)
    return {name: df for name, df in results.items() if models[name].stored_as != VIEW}


def register_names(target: Warehouse) -> None:
    """Register a built warehouse's tables and views in Spark's catalog without rebuilding them.

    Use this to restore the entries in an application whose catalog is missing them.
    """
    for address in PUBLISHED:
        if address not in VIEWS:
            target.name_table(address)
    for name, query in build_view_definitions(target).items():
        replace_view(target.spark, catalog_name(address_of(name)), query)


def _register_build(target: Warehouse) -> None:
    """Register the table models, or all objects in a published warehouse, since its views depend on its settings."""
    if target.table(*DATA_DICTIONARY).exists():
        register_names(target)
    elif not target.initial:
        for name, model in MODELS.items():
            if model.stored_as == TABLE and target.table(model.layer, name).exists():
                target.name_table(address_of(name))


def publish_models(target: Warehouse) -> None:
    """Expose a built warehouse's sources and models as temp views, and restore its persistent catalog entries."""
    for name in SCHEMAS:
        if name in target:
            target[name].createOrReplaceTempView(name)
    for name, model in build_model_catalog(load_settings(target)).items():
        if model.stored_as == VIEW:
            publish_model(target, name, model)
        else:
            target.read_table(model.layer, name).createOrReplaceTempView(name)
    _register_build(target)


def describe_models(target: Warehouse) -> DataFrame:
    """Return each published model's layer, materialization and row count."""
    summaries = {
        name: target.read_table(model.layer, name).select(
            F.lit(model.layer).alias("layer"),
            F.lit(model.stored_as).alias("stored_as"),
            F.count("*").alias("row_count"),
        )
        for name, model in MODELS.items()
    }
    return union_with_label("model_name", summaries)
