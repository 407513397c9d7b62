"""Crash-safe tables backed by plain Parquet.

Spark's overwrite mode deletes the old data before writing the new, and Parquet has no upsert. Each
``Table`` write therefore goes to a new numbered directory and is committed once Spark adds the
``_SUCCESS`` marker. Nothing is ever deleted: readers keep the snapshot they opened, and a retention
policy may remove the ``superseded()`` directories. Concurrent writers are not supported.
"""

import copy
import hashlib
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from calibrant import storage
from calibrant.functions.times import calendar_date
from calibrant.operators.joins import filter_pending
from calibrant.operators.shaping import single_row_df, union_all
from calibrant.operators.snapshots import INGESTED_AT_COLUMN, latest_per_key

REPLACE = "replace"
APPEND = "append"
UPSERT = "upsert"
SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
MAX_UNFOLDED_UPSERTS = 24
LOAD_DATE = "_LOAD_DATE"
# Spark includes the same UUID in the name of every file produced by a write job.
WRITE_JOB_ID_PATTERN = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")


class TableNotFoundError(LookupError):
    """Raised when a table is read before its first write."""


class Write(NamedTuple):
    """A committed write, stored in a directory named ``NUMBER-KIND`` or ``NUMBER-KIND-TAG``."""

    path: str
    number: int
    kind: str
    tag: str | None = None

    @classmethod
    def at(cls, path: str) -> "Write":
        version, *kind_and_tag = path.rpartition("/")[2].split("-", 2)
        return cls(path, int(version), *kind_and_tag)


@dataclass
class Table:
    """A table with atomic append, replace and upsert operations.

    ``schema`` enforces the columns and lets the table be read as empty before its first write.
    ``initial`` bootstraps the table from existing rows without copying them.
    An append or upsert with a ``tag`` is idempotent: a retry computes nothing and returns the stored rows.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    schema: str | None = None
    initial: DataFrame | None = None
    on_write: Callable[[], None] = lambda: None
    _schemas: dict[int, StructType] = field(
        default_factory=dict, init=False, repr=False
    )

    def writes(self) -> list[Write]:
        """Return all committed writes, oldest first."""
        markers = storage.glob(self.spark, self.path, "[0-9]*-*/_SUCCESS")
        return [Write.at(marker.removesuffix("/_SUCCESS")) for marker in markers]

    def tagged(self) -> dict[str, Write]:
        return {write.tag: write for write in self.writes() if write.tag}

    def superseded(self) -> list[str]:
        """Return the write directories that are no longer part of the current snapshot."""
        live_writes = self._live_writes()
        return [write.path for write in self.writes() if write not in live_writes]

    def exists(self) -> bool:
        return self.initial is not None or bool(self.writes())

    def plain_location(self) -> str:
        """Return a directory or glob pattern from which any Parquet reader can load the stored rows.

        Upserts are compacted into a new copy first, since external readers would not apply them.
        """
        if any(write.kind == UPSERT for write in self._live_writes()):
            self.replace(self.read())
        live_writes = self._live_writes()
        root = storage.escape_glob(storage.qualify_path(self.spark, self.path))
        attempt_dirs = storage.glob(self.spark, self.path, "[0-9]*-*")
        if len(attempt_dirs) == sum(write.kind == APPEND for write in live_writes):
            return root
        dir_names = ",".join(
            storage.escape_glob(write.path.rpartition("/")[2]) for write in live_writes
        )
        return (
            f"{root}/{{{dir_names}}}" if len(live_writes) > 1 else f"{root}/{dir_names}"
        )

    def without_initial(self) -> "Table":
        """Return a copy of the table without ``initial``, containing only the rows written to it."""
        table_copy = copy.copy(self)
        table_copy.initial = None
        return table_copy

    def read(self) -> DataFrame:
        """Read the current snapshot of the table. Later writes do not affect the result."""
        live_writes = self._live_writes()
        upserts = [write for write in live_writes if write.kind == UPSERT]
        base_df = self._base(live_writes)
        if not upserts:
            return base_df
        changes_df = self.read_writes(*upserts)
        key_columns = changes_df.schema["_write"].metadata["key"]
        latest_df = (
            latest_per_key(changes_df, key_columns, "_write")
            if len(upserts) > 1
            else changes_df
        )
        return filter_pending(base_df, changes_df, key_columns).unionByName(
            _drop_tombstones(latest_df)
        )

    def read_writes(self, *writes: Write) -> DataFrame:
        """Read the rows stored by the given writes, which must be of the same kind."""
        cached_schema = self._schemas.get(writes[-1].number)
        reader = (
            self.spark.read.schema(cached_schema) if cached_schema else self.spark.read
        )
        return reader.parquet(*(storage.escape_glob(write.path) for write in writes))

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append ``df``, creating the table if needed, and return the rows read back from storage."""
        upserts = [write for write in self._live_writes() if write.kind == UPSERT]
        if upserts and not self.read_writes(*upserts).filter("_removed").isEmpty():
            # Compact first so that earlier tombstones do not mask the appended rows.
            self.replace(self.read())
        return self._write(APPEND, self._conform(df), tag)

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the table with ``df``, which may derive from it, and return the rows read back from storage."""
        return self._write(REPLACE, self._conform(df), tag)

    def upsert(
        self, df: DataFrame, removed: DataFrame | None = None, tag: str | None = None
    ) -> DataFrame:
        """Upsert one row per key, delete the ``removed`` keys, and return the rows read back from storage.

        Only the changes are written, and they are merged on read. The table is compacted into a new copy
        once there are too many upserts, or they are so large that every read would shuffle much of it.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by")
        if not self.exists():
            return self.append(df, tag)
        change_dfs = [self._conform(df).withColumn("_removed", F.lit(False))]
        if removed is not None:
            change_dfs.append(removed.select(*self.key, F.lit(True).alias("_removed")))
        written_df = self._write(UPSERT, union_all(change_dfs), tag)
        if self._needs_folding():
            self.replace(self.read())
        return _drop_tombstones(written_df)

    def _write(self, kind: str, df: DataFrame, tag: str | None = None) -> DataFrame:
        if tag and kind != REPLACE and (existing_write := self.tagged().get(tag)):
            return self.read_writes(existing_write)
        attempt_dirs = storage.glob(self.spark, self.path, "[0-9]*-*")
        version = Write.at(attempt_dirs[-1]).number + 1 if attempt_dirs else 1
        write = Write.at(
            f"{self.path}/{version:08d}-{kind}" + (f"-{tag}" if tag else "")
        )
        if kind == UPSERT:
            # Store the key in the column metadata so that readers do not need to supply it.
            df = df.select(
                "*", F.lit(version).alias("_write", metadata={"key": list(self.key)})
            )
        df.write.option(SUCCESS_MARKER_KEY, True).parquet(write.path)
        self._schemas[version] = df.schema
        self.on_write()
        return self.read_writes(write)

    def _live_writes(self) -> list[Write]:
        writes = self.writes()
        start = max(
            (index for index, write in enumerate(writes) if write.kind == REPLACE),
            default=0,
        )
        return writes[start:]

    def _base(self, live_writes: list[Write]) -> DataFrame:
        """Return the base rows, before any upserts are applied."""
        base_writes = [write for write in live_writes if write.kind != UPSERT]
        dfs = [self.read_writes(*base_writes)] if base_writes else []
        if self.initial is not None and not any(
            write.kind == REPLACE for write in base_writes
        ):
            dfs.append(self._conform(self.initial))
        return union_all(dfs) if dfs else self._empty()

    def _needs_folding(self) -> bool:
        live_writes = self._live_writes()
        upserts = [write for write in live_writes if write.kind == UPSERT]
        if not upserts:
            return False
        if len(upserts) > MAX_UNFOLDED_UPSERTS:
            return True
        changes_df = self.read_writes(*upserts)
        if storage.fits_broadcast(changes_df.select(*self.key)):
            return False
        return 2 * storage.estimate_size_bytes(
            changes_df
        ) > storage.estimate_size_bytes(self._base(live_writes))

    def _conform(self, df: DataFrame) -> DataFrame:
        if not self.schema:
            return df
        return df.select(
            *(
                F.col(column.name).cast(column.dataType)
                for column in StructType.fromDDL(self.schema)
            )
        )

    def _empty(self) -> DataFrame:
        if not self.schema:
            raise TableNotFoundError(self.path)
        null_struct = F.lit(None).cast(StructType.fromDDL(self.schema)).alias("blank")
        return (
            single_row_df(self.spark)
            .select(null_struct)
            .select("blank.*")
            .filter(F.lit(False))
        )


def _drop_tombstones(df: DataFrame) -> DataFrame:
    if "_removed" not in df.columns:
        return df
    return df.filter(~F.col("_removed")).drop("_removed", "_write")


def write_incremental(df: DataFrame, target: Table) -> DataFrame:
    """Append one row for each key not yet in ``target``, so that reruns are idempotent."""
    new_df = filter_pending(df, target.read(), target.key) if target.exists() else df
    return target.append(new_df.dropDuplicates(list(target.key)))


@dataclass
class SnapshotLog:
    """An append-only Parquet dataset of timestamped loads, partitioned by load date.

    Any Parquet reader can open it. ``initial`` supplies earlier loads that are stored externally.
    """

    spark: SparkSession
    path: str
    initial: DataFrame | None = None
    on_write: Callable[[], None] = lambda: None

    def exists(self) -> bool:
        return self.initial is not None or bool(self._load_days())

    def read(self, since: date | None = None) -> DataFrame:
        """Read all loads, or only those on or after ``since``, pruning earlier partitions.

        Uses the latest load's schema with lowercase column names. Newly added columns are null in older loads.
        """
        loads_df = self._read(self.initial, [self.path], self._load_days()[-1:])
        return (loads_df.filter(F.col(LOAD_DATE) >= since) if since else loads_df).drop(
            LOAD_DATE
        )

    def plain_location(self) -> str:
        """Return the directory from which any Parquet reader can read the stored loads."""
        return storage.escape_glob(storage.qualify_path(self.spark, self.path))

    def deliveries(self) -> dict[str, list[str]]:
        """List each append's files, keyed by a delivery ID unique to that set of files. No file is opened."""
        files_by_job = defaultdict(list)
        for file in storage.glob(self.spark, self.path, f"{LOAD_DATE}=*/[^._]*"):
            relative_path = "/".join(file.split("/")[-2:])
            job_id_match = WRITE_JOB_ID_PATTERN.search(relative_path)
            files_by_job[
                job_id_match.group() if job_id_match else relative_path
            ].append(file)
        return {
            f"{job_id}:{len(files)}": files for job_id, files in files_by_job.items()
        }

    def initial_delivery(self) -> str | None:
        """Return a delivery ID for the ``initial`` loads that changes when their set of files does."""
        if self.initial is None:
            return None
        fingerprint = (self.initial.semanticHash(), sorted(self.initial.inputFiles()))
        return hashlib.sha256(repr(fingerprint).encode()).hexdigest()

    def read_files(self, files: Sequence[str], include_initial: bool) -> DataFrame:
        """Read the given log files using their merged schema."""
        initial_df = (
            self.initial
            if include_initial or self.initial is None
            else self.initial.limit(0)
        )
        return self._read(initial_df, files, files or self._load_days()[-1:]).drop(
            LOAD_DATE
        )

    def append(self, df: DataFrame) -> int:
        """Append rows that have an ingestion timestamp, creating the log if needed, and return the row count."""
        observation = Observation()
        dated_df = df.observe(observation, F.count("*").alias("rows")).withColumn(
            LOAD_DATE, calendar_date(F.col(INGESTED_AT_COLUMN))
        )
        dated_df.write.mode("append").partitionBy(LOAD_DATE).parquet(self.path)
        self.on_write()
        return observation.get["rows"]

    def _read(
        self,
        initial: DataFrame | None,
        paths: Sequence[str],
        schema_paths: Sequence[str],
    ) -> DataFrame:
        dfs = (
            []
            if initial is None
            else [
                initial.withColumn(LOAD_DATE, calendar_date(F.col(INGESTED_AT_COLUMN)))
            ]
        )
        if schema_paths:
            schema = self.spark.read.parquet(
                *map(storage.escape_glob, schema_paths), mergeSchema=True
            ).schema
            reader = self.spark.read.schema(schema.add(LOAD_DATE, "date")).option(
                "basePath", self.path
            )
            stored_df = reader.parquet(*map(storage.escape_glob, paths))
            dfs.append(stored_df.toDF(*map(str.lower, stored_df.columns)))
        if not dfs:
            raise TableNotFoundError(self.path)
        return union_all(dfs)

    def _load_days(self) -> list[str]:
        return storage.glob(self.spark, self.path, f"{LOAD_DATE}=*")


class UnmergedLoads:
    """The deliveries in a log that have not yet been merged into a table, regardless of load date."""

    def __init__(self, log: SnapshotLog, merged_table: Table):
        self._log = log
        self._receipts = Table(
            merged_table.spark,
            f"{merged_table.path}_deliveries",
            schema="delivery string",
        )
        deliveries = log.deliveries()
        initial_id = log.initial_delivery()
        available_ids = {*deliveries, *filter(None, [initial_id])}
        merged_ids = self._taken(available_ids)
        self._names = sorted(merged_ids | available_ids)
        self._covered = sorted(merged_ids) if merged_ids == deliveries.keys() else []
        self._files = [
            file
            for delivery_id, files in deliveries.items()
            if delivery_id not in merged_ids
            for file in files
        ]
        self._with_initial = initial_id is not None and initial_id not in merged_ids

    def __bool__(self) -> bool:
        return bool(self._files) or self._with_initial

    def read(self) -> DataFrame:
        return self._log.read_files(self._files, self._with_initial)

    def merged_jobs(self) -> list[str]:
        """Return the log's write job IDs if the table has merged all of their files and no external rows."""
        return [delivery_id.rpartition(":")[0] for delivery_id in self._covered]

    def mark_merged(self) -> None:
        """Record the deliveries as merged. Call after the merge commits; an earlier failure only repeats the merge."""
        deliveries_df = single_row_df(self._log.spark).select(
            F.explode(F.lit(self._names)).alias("delivery")
        )
        self._receipts.replace(deliveries_df, _digest(self._names))

    def _taken(self, available_ids: set[str]) -> set[str]:
        """Return the merged delivery IDs. Runs no Spark job if the latest tag is the digest of ``available_ids``."""
        writes = self._receipts.writes()
        if writes and writes[-1].tag == _digest(available_ids):
            return available_ids
        return (
            {row.delivery for row in self._receipts.read().collect()}
            if writes
            else set()
        )


def _digest(delivery_ids: Iterable[str]) -> str:
    return hashlib.sha256(repr(sorted(delivery_ids)).encode()).hexdigest()
