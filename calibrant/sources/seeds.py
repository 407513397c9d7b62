"""Read and write manually maintained CSV seed tables."""

from pyspark.sql import DataFrame, SparkSession

from calibrant.storage import escape_glob

# Standard CSV as exported by spreadsheets: quotes are escaped by doubling, and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_seed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV file or directory with an explicit schema.

    Empty cells are read as null. A header that does not match the schema, or a malformed row, raises an error.
    """
    reader = spark.read.schema(schema).options(**CSV_OPTIONS)
    return reader.csv(
        escape_glob(path),
        mode="FAILFAST",
        multiLine=True,
        enforceSchema=False,
        unescapedQuoteHandling="RAISE_ERROR",
    )


def write_seed(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory as CSV that can be edited and reloaded."""
    df.write.options(**CSV_OPTIONS).csv(path, emptyValue="")
