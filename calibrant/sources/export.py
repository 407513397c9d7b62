"""Reader for exports: directories with one ``NAME.parquet`` file or directory per source table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from calibrant import storage
from calibrant.sources.schemas import ORDERS, SCHEMAS, STATE_CHANGES

# Some loaders store business timestamps as strings, so these tables' schemas are inferred from their files.
LOOSELY_TYPED_TABLES = (ORDERS, STATE_CHANGES)
# By default, a file stream ignores files that are a week older than the latest one, and processes
# the entire backlog as a single micro-batch, which a failure would force it to reprocess in full.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d", "maxBytesPerTrigger": 256 * 2**30}


@dataclass(frozen=True)
class Export:
    spark: SparkSession
    folder: str

    def __contains__(self, name: str) -> bool:
        return name in SCHEMAS and storage.exists(
            self.spark, f"{self.folder}/{name}.parquet"
        )

    def __getitem__(self, name: str) -> DataFrame:
        path = storage.escape_glob(f"{self.folder}/{name}.parquet")
        if name not in LOOSELY_TYPED_TABLES:
            return self.spark.read.schema(SCHEMAS[name]).parquet(path)
        log_df = self.spark.read.parquet(path)
        return log_df.toDF(*map(str.lower, log_df.columns))

    def stream(self, name: str, **options: object) -> DataFrame:
        """Read the table's Parquet files as a stream, using the declared schema."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(
            **{**FILE_STREAM_OPTIONS, **options}
        )
        # The file stream source rejects a path to a single file, but accepts it as a glob pattern.
        return reader.parquet(f"{storage.escape_glob(self.folder)}/{{{name}.parquet}}")
