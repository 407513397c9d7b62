"""Partition sizing for work that is far more expensive than its input size suggests."""

from pyspark.sql import DataFrame

from calibrant.storage import estimate_size_bytes

# Spark's minimum file split size. A single split can hold a hundred thousand compressed replies.
MIN_SPLIT_BYTES = 4 * 2**20
# Below this size, task startup overhead outweighs the gain from more parallelism.
MIN_REPARTITION_BYTES = 2**18


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the scan is too small to use them. Larger inputs are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    should_repartition = (
        not df.isStreaming
        and MIN_REPARTITION_BYTES
        < estimate_size_bytes(df)
        < num_cores * MIN_SPLIT_BYTES / 2
    )
    return df.repartition(num_cores) if should_repartition else df


def estimate_sort_partitions(df: DataFrame) -> int:
    """Estimate sort partitions: one per minimum split, at least one per core, capped at the shuffle partitions."""
    spark = df.sparkSession
    target_partitions = max(
        estimate_size_bytes(df) // MIN_SPLIT_BYTES,
        spark.sparkContext.defaultParallelism,
    )
    return min(target_partitions, spark._jconf.numShufflePartitions())
