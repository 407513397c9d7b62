"""A warehouse of stored tables and published views under one root directory, addressed by layer and name."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from calibrant import storage
from calibrant.functions.replies import parse_response_json
from calibrant.operators.shaping import union_all
from calibrant.operators.snapshots import FIRST_INGESTED_AT_COLUMN, INGESTED_AT_COLUMN
from calibrant.sources import names, schemas
from calibrant.sources.export import Export
from calibrant.sources.tables import SnapshotLog, Table, UnmergedLoads

RAW = "raw"
SEEDS = "seeds"
STAGING = "staging"
INTERMEDIATE = "intermediate"
ANALYTICS = "analytics"
LEDGER_MODEL = "stg_pdf__extracted"
# Virtual layer with no directory: its logs are read through ``Warehouse.current``.
CURRENT = "current"
# Layers that map to a differently named schema in the Spark catalog.
CATALOG_SCHEMAS = {RAW: "raw_data", SEEDS: ANALYTICS}

Address = tuple[str, str]
"""A ``(layer, name)`` pair that identifies a table or view."""


class Sources(Protocol):
    """A lookup of source tables by name, such as an export, a warehouse or a plain dictionary."""

    def __contains__(self, name: str) -> bool: ...

    def __getitem__(self, name: str) -> DataFrame: ...


class View(NamedTuple):
    define: Callable[..., DataFrame]
    inputs: Sequence[Address]
    rows: DataFrame


# For each session, maps a view name to the warehouse that last published it.
_publishers: dict[SparkSession, dict[str, "Warehouse"]] = defaultdict(dict)


def source_address(name: str) -> Address:
    """Return the warehouse address of a source table."""
    if name == schemas.LEDGER:
        return STAGING, LEDGER_MODEL
    return SEEDS if name in schemas.SEED_SCHEMAS else RAW, name


def catalog_name(address: Address) -> str:
    """Return the qualified catalog name (``SCHEMA.NAME``) of a table or view."""
    layer, name = address
    return f"{CATALOG_SCHEMAS.get(layer, layer)}.{name}"


class Warehouse:
    """A collection of tables stored at ``ROOT/LAYER/NAME``.

    ``initial`` bootstraps the source tables from external data, which is never modified. Use it
    to adopt existing data, or to dry-run a job against it, without copying anything. Tables
    listed in ``without`` still start empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial: Sources | None = None,
        without: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial = {} if initial is None else initial
        self._location = storage.qualify_path(spark, root)
        self._without = without
        self._tables: dict[Address, Table | SnapshotLog] = {}
        self._views: dict[Address, View] = {}

    def __contains__(self, name: str) -> bool:
        return name in schemas.SCHEMAS and self._stored(*source_address(name)).exists()

    def __getitem__(self, name: str) -> DataFrame:
        return self.read_table(*source_address(name))

    @property
    def landing(self) -> Table:
        """The landing table of ingested certificate files, including their binary content."""
        return self.table(RAW, schemas.FILES)

    @property
    def texts(self) -> Table:
        return self.table(RAW, schemas.TEXTS)

    @property
    def ledger(self) -> Table:
        """The extraction ledger, which stores the LLM response for each document."""
        return self.table(STAGING, LEDGER_MODEL)

    def log(self, name: str) -> SnapshotLog:
        """Return the snapshot log of an operational table, stored under its uppercase name."""
        address = (RAW, name.lower())
        if address not in self._tables:
            path = f"{self.root}/{RAW}/{name.upper()}"
            initial = self._initial_rows(name.lower())
            current_address = (CURRENT, name.lower())
            self._tables[address] = SnapshotLog(
                self.spark,
                path,
                initial,
                lambda: self._written(address, current_address),
            )
        return self._tables[address]

    def merged(self, name: str) -> Table:
        """Return the table that holds the latest row per ID across a log's merged loads."""
        return self.table(INTERMEDIATE, f"{name}_current", ["id"])

    def current(self, name: str, keep_stamps: bool = False) -> DataFrame:
        """Return rows with the same ``get_current_rows`` result as the full log, without scanning merged loads."""
        log = self.log(name)
        merged_table = self.merged(name)
        if not merged_table.exists():
            return log.read()
        unmerged_loads = UnmergedLoads(log, merged_table)
        merged_df = merged_table.read().drop(FIRST_INGESTED_AT_COLUMN)
        if unmerged_loads:
            return union_all([merged_df, unmerged_loads.read()])
        return merged_df if keep_stamps else merged_df.drop(INGESTED_AT_COLUMN)

    def state_of(self, layer: str, name: str) -> list | None:
        """Return a version token that changes on each write to a table or log, or None if it has ``initial`` rows."""
        table = self._stored(layer, name)
        if table.initial is not None:
            return None
        return (
            list(table.deliveries())
            if isinstance(table, SnapshotLog)
            else [w.number for w in table.writes()]
        )

    def table(
        self, layer: str, name: str, key: Sequence[str] = (), schema: str | None = None
    ) -> Table:
        """Return a handle to a stored table, which may not exist yet. Upserts require a ``key``."""
        address = (layer, name)
        if address not in self._tables:
            schema = schemas.SCHEMAS.get(name, schema)
            initial = self._initial_rows(name)
            if address == source_address(schemas.LEDGER):
                key = ["pdf_filename"]
                schema = schemas.STORED_LEDGER_SCHEMA
                initial = self._initial_ledger()
            path = f"{self.root}/{layer}/{name}"
            self._tables[address] = Table(
                self.spark, path, key, schema, initial, lambda: self._written(address)
            )
        table = self._tables[address]
        table.key, table.schema = key or table.key, schema or table.schema
        return table

    def read_table(self, layer: str, name: str) -> DataFrame:
        """Read a published view or a stored table."""
        if layer == CURRENT:
            return self.current(name)
        view = self._views.get((layer, name))
        return view.rows if view else self._stored(layer, name).read()

    def replace_table(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a stored table and return the rows read back from storage."""
        return self.table(layer, name).replace(df)

    def publish_view(
        self,
        layer: str,
        name: str,
        build_view: Callable[..., DataFrame],
        inputs: Sequence[Address],
    ) -> DataFrame:
        """Register ``build_view(*inputs)`` as the temporary view ``name``, evaluated on every read.

        Spark caches a view's file listing, so the view is refreshed after each write to an upstream
        table made through any ``Warehouse`` in this session with the same root.
        """
        _publishers[self.spark][name] = self
        self._define_view((layer, name), build_view, inputs)
        return self.spark.table(name)

    def name_table(self, address: Address) -> None:
        """Register a stored table in the Spark catalog. Later writes keep the catalog entry up to date."""
        table = self._stored(*address)
        is_empty_log = isinstance(table, SnapshotLog) and not table.exists()
        schema = (
            StructType.fromDDL(schemas.LOG_SCHEMAS[address[1]])
            if is_empty_log
            else table.read().schema
        )
        names.register_external_table(
            self.spark,
            catalog_name(address),
            schema,
            table.plain_location(),
            self._location,
        )

    def has_named(self, address: Address) -> bool:
        """Return whether the table is registered in the Spark catalog and owned by this warehouse."""
        is_valid_identifier = all(
            part.isascii() and part.isidentifier() for part in address
        )
        return (
            is_valid_identifier
            and names.get_table_owner(self.spark, catalog_name(address))
            == self._location
        )

    def refresh_views(self) -> None:
        """Refresh all views to pick up writes from other applications."""
        views = [
            view
            for warehouse in self._namesakes()
            for view in warehouse._views.values()
        ]
        self.follow(*(address for view in views for address in view.inputs))

    def follow(self, *addresses: Address) -> None:
        """Refresh the views downstream of the given tables."""
        for warehouse in self._namesakes():
            changed_addresses = set(addresses)
            for address, view in list(warehouse._views.items()):
                if changed_addresses.intersection(view.inputs):
                    warehouse._define_view(address, view.define, view.inputs)
                    changed_addresses.add(address)

    def _written(self, address: Address, *derived_addresses: Address) -> None:
        self.follow(address, *derived_addresses)
        if self.has_named(address):
            self.name_table(address)

    def _namesakes(self) -> set["Warehouse"]:
        return {
            self,
            *(
                other
                for other in list(_publishers[self.spark].values())
                if other._location == self._location
            ),
        }

    def _define_view(
        self,
        address: Address,
        build_view: Callable[..., DataFrame],
        inputs: Sequence[Address],
    ) -> None:
        view_df = build_view(
            *(self.read_table(*input_address) for input_address in inputs)
        )
        self._views[address] = View(build_view, inputs, view_df)
        if _publishers[self.spark][address[1]] is self:
            view_df.createOrReplaceTempView(address[1])

    def _stored(self, layer: str, name: str) -> Table | SnapshotLog:
        is_log = layer == RAW and name not in schemas.DOCUMENT_SCHEMAS
        return self.log(name) if is_log else self.table(layer, name)

    def _initial_rows(self, name: str) -> DataFrame | None:
        return (
            self.initial[name]
            if name not in self._without and name in self.initial
            else None
        )

    def _initial_ledger(self) -> DataFrame | None:
        ledger_df = self._initial_rows(schemas.LEDGER)
        if ledger_df is None:
            return None
        defaults = {
            "clean_json": parse_response_json(F.col("llm_raw_response")),
            "model_name": F.lit(None),
        }
        return ledger_df.withColumns(
            {
                name: expr
                for name, expr in defaults.items()
                if name not in ledger_df.columns
            }
        )


def open_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Open the source tables in ``data_dir``, which is either a warehouse root or an export."""
    return (
        Warehouse(spark, data_dir)
        if storage.exists(spark, f"{data_dir}/{RAW}")
        else Export(spark, data_dir)
    )


def open_workspace(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    without: Sequence[str] = (),
) -> Warehouse:
    """Open a warehouse at ``target_dir``, bootstrapped from the tables in ``data_dir``.

    If ``target_dir`` is omitted, a new warehouse is created in the cluster's shared directory.
    """
    root = target_dir or storage.create_scratch_folder(spark, "warehouse")
    is_in_place = storage.qualify_path(spark, root) == storage.qualify_path(
        spark, data_dir
    )
    return Warehouse(
        spark, root, None if is_in_place else open_sources(spark, data_dir), without
    )
