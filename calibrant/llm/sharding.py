"""Partition documents into equal-sized shards, clustered by metadata with a k-d tree.

Each node is split along its widest dimension at the byte-weighted median, one tree level at a time.
Medians are found by iteratively refining histograms in Spark, so documents are not sorted and only
one row per node is collected. Texts are read once, to compute their sizes, and are never shuffled
during assignment.

A position on a dimension packs the scaled value, a text hash and a row hash into one integer. This
lets a skewed source or duplicate group, even a third of the corpus, be split like any other range.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from calibrant.llm.corpus import document_key, with_doc_key, text_key
from calibrant.operators.joins import lookup_join
from calibrant.storage import materialize

DIMENSIONS = ("lang", "source", "n_chars")
VALUE_BITS, TEXT_BITS, ROW_BITS = 20, 23, 20
BIN_BITS = 12
# The median search converges once the median bin holds at most this fraction of one shard.
TOLERANCE = 0.005
# Limits the number of rows collected and broadcast per tree level.
MAX_SHARDS = 2**20
# Number of buckets per shard, so that rows can be numbered in parallel.
LANES = 256


@dataclass
class MedianSplit:
    """State of the weighted median search for one node. A node's id is the id of its first shard."""

    node: int
    upper_node: int
    dimension: int
    low: int
    high: int
    # Remaining bytes to assign to the lower child from positions between ``low`` and ``high``.
    wanted: float
    cut: int | None = None

    def shift(self) -> int:
        """Return the bit shift for the next bins. Duplicates are only split once a single text remains in range."""
        is_single_text = self.low >> ROW_BITS == self.high >> ROW_BITS
        return max(
            (self.high - self.low).bit_length() - BIN_BITS,
            0 if is_single_text else ROW_BITS,
        )

    def narrow(self, median_bin: Row, tolerance_bytes: float) -> None:
        self.low, self.high, self.wanted = (
            median_bin.low,
            median_bin.high,
            self.wanted - median_bin.before,
        )
        if median_bin.size <= tolerance_bytes or self.low == self.high:
            self.cut = self.high if 2 * self.wanted >= median_bin.size else self.low - 1


def assign_shards(
    docs: DataFrame,
    target_bytes: int = 2**30,
    shards: int | None = None,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Return doc_key, doc_id, size, text_crc32, ``shard`` and a contiguous per-shard ``slot`` for each input row.

    Size is the text's UTF-8 byte length plus 1. The shard count is ``shards`` if given, and is otherwise
    derived from ``target_bytes``. Numeric dimensions are min-max scaled; others are hashed to keep
    equal values together. Null is a distinct value that sorts before all numbers.

    Duplicate texts share the coordinates that sort first among them, and are split only if they straddle
    a median and exceed the tolerance. Rows with the same id and text always share a shard. A single text
    is never split, so a very long one can leave a shard empty. A null text has size 1 and checksum 0
    (the CRC32 of empty input). Null ids are preserved. Empty input produces empty output.
    """
    points = materialize(
        _documents_to_points(docs, dimensions).withColumn("node", F.lit(0))
    )
    total_bytes = points.agg(F.sum("size")).first()[0] or 0
    shards = max(1, ceil(total_bytes / target_bytes)) if shards is None else shards
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(
            f"The number of shards must be between 1 and {MAX_SHARDS}, not {shards}"
        )

    shard_counts = {0: shards}
    while splits := _plan_splits(points, shard_counts, len(dimensions)):
        while pending_splits := {
            split.node: split for split in splits if split.cut is None
        }:
            for median_bin in _find_median_bins(points, list(pending_splits.values())):
                pending_splits[median_bin.node].narrow(
                    median_bin, TOLERANCE * total_bytes / shards
                )
        points = _assign_child_nodes(points, splits)
        for split in splits:
            lower_count = split.upper_node - split.node
            shard_counts |= {
                split.node: lower_count,
                split.upper_node: shard_counts[split.node] - lower_count,
            }
    return _assign_slots(points.withColumn("shard", F.col("node").cast("int")))


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard`` and sorted by slot, replacing any existing ``shard`` column."""
    shard_lookup = assignment.groupBy("doc_key", "shard").agg(
        F.min("slot").alias("slot")
    )
    assigned_df = lookup_join(
        with_doc_key(docs.drop("shard")), shard_lookup, "doc_key", "inner"
    )
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.select("doc.*", "shard").write.partitionBy("shard").parquet(path)


def _documents_to_points(docs: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    def top_bits(hash_col: Column | str, num_bits: int) -> Column:
        return F.shiftrightunsigned(hash_col, 64 - num_bits)

    def encode_dimension(name: str) -> Column:
        if not isinstance(docs.select(name).schema[0].dataType, NumericType):
            return top_bits(F.xxhash64(name), VALUE_BITS).cast("double")
        return F.when(
            F.abs(F.col(name).cast("double")) < float("inf"), F.col(name).cast("double")
        )

    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    metadata_df = materialize(
        docs.select(
            document_key().alias("doc_key"),
            text_key().alias("text_key"),
            "doc_id",
            (F.length(text_bytes).cast("long") + 1).alias("size"),
            F.crc32(text_bytes).alias("text_crc32"),
            F.array(*map(encode_dimension, dimensions)).alias("values"),
        )
    )
    values = [F.col("values")[index] for index in range(len(dimensions))]
    bounds = metadata_df.agg(
        *[F.array(F.min(value), F.max(value)) for value in values]
    ).first()
    scaled = [
        F.coalesce(
            1
            + F.floor(
                (value - low) / ((high or 0) - (low or 0) or 1) * (2**VALUE_BITS - 2)
            ),
            F.lit(0),
        )
        for value, (low, high) in zip(values, bounds)
    ]
    coords_by_text = metadata_df.groupBy("text_key").agg(
        F.min(F.array(*scaled)).alias("scaled")
    )
    tiebreaker = F.shiftleft(top_bits("text_key", TEXT_BITS), ROW_BITS) + top_bits(
        "doc_key", ROW_BITS
    )
    positions = F.transform(
        "scaled", lambda value: F.shiftleft(value, TEXT_BITS + ROW_BITS) + tiebreaker
    )
    points = lookup_join(metadata_df, coords_by_text, "text_key").withColumn(
        "positions", positions
    )
    return points.drop("values", "scaled", "text_key")


def _plan_splits(
    points: DataFrame, shard_counts: dict[int, int], num_dims: int
) -> list[MedianSplit]:
    """Plan a split along the widest dimension for each non-empty node that covers multiple shards."""
    if max(shard_counts.values()) == 1:
        return []
    bound_exprs = [
        F.array(F.min(F.col("positions")[d]), F.max(F.col("positions")[d]))
        for d in range(num_dims)
    ]
    splits = []
    for node, size, bounds in (
        points.groupBy("node").agg(F.sum("size"), F.array(*bound_exprs)).collect()
    ):
        if lower_count := shard_counts[node] // 2:
            widths = [
                (high >> TEXT_BITS + ROW_BITS) - (low >> TEXT_BITS + ROW_BITS)
                for low, high in bounds
            ]
            axis = widths.index(max(widths))
            splits.append(
                MedianSplit(
                    node,
                    node + lower_count,
                    axis,
                    *bounds[axis],
                    size * lower_count / shard_counts[node],
                )
            )
    return splits


def _with_splits(
    points: DataFrame, splits: list[MedianSplit], *fields: str
) -> DataFrame:
    """Join each point to the given fields of its node's split and add its ``position`` on the split dimension."""
    table = pa.Table.from_pylist(
        [asdict(split) | {"shift": split.shift()} for split in splits]
    )
    splits_df = F.broadcast(
        points.sparkSession.createDataFrame(
            table.select(["node", "dimension", *fields])
        )
    )
    position = F.col("positions")[F.col("dimension").cast("int")]
    return points.join(splits_df, "node", "left").withColumn("position", position)


def _find_median_bins(points: DataFrame, splits: list[MedianSplit]) -> list[Row]:
    in_range_df = _with_splits(points, splits, "low", "high", "shift", "wanted").filter(
        "position BETWEEN low AND high"
    )
    bins = in_range_df.groupBy(
        "node", "wanted", F.expr("shiftright(position, int(shift))")
    ).agg(
        F.sum("size").alias("size"),
        F.min("position").alias("low"),
        F.max("position").alias("high"),
    )
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("node").orderBy("low")
    ) - F.col("size")
    return (
        bins.withColumn("before", preceding_bytes)
        .filter("before < wanted AND wanted <= before + size")
        .collect()
    )


def _assign_child_nodes(points: DataFrame, splits: list[MedianSplit]) -> DataFrame:
    child = F.when(F.col("position") > F.col("cut"), F.col("upper_node")).otherwise(
        F.col("node")
    )
    return (
        _with_splits(points, splits, "cut", "upper_node")
        .withColumn("node", child)
        .select(points.columns)
    )


def _assign_slots(points: DataFrame) -> DataFrame:
    bucketed_df = points.withColumn("lane", F.pmod("doc_key", F.lit(LANES)))
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("lane")) - F.col(
        "count"
    )
    bucket_offsets = (
        bucketed_df.groupBy("shard", "lane")
        .count()
        .select("shard", "lane", offset.alias("earlier"))
    )
    slot = (
        F.col("earlier")
        + F.row_number().over(Window.partitionBy("shard", "lane").orderBy("doc_key"))
        - 1
    )
    joined_df = bucketed_df.join(bucket_offsets, ["shard", "lane"])
    return joined_df.select(
        "doc_key", "doc_id", "size", "text_crc32", "shard", slot.alias("slot")
    )
