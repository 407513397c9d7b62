"""Find connected components of similar items without comparing all pairs in a bucket.

A *posting* is a (bucket, entry) row. Two items can be similar only if they share a bucket and their
entries are compatible. Components are built in two passes. The first verifies each item against the
leaders of its buckets, which labels a large cluster of near-duplicates in linear time. The second
verifies only pairs with different labels, since no other pair can merge two components, so connectivity
is preserved. Items that match none of a bucket's leaders are still compared with all of its members.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calibrant.operators.components import connected_components
from calibrant.operators.joins import lookup_join

PairPredicate = Callable[[Column, Column], Column]


def with_bucket_leaders(postings: DataFrame, is_compatible: PairPredicate) -> DataFrame:
    """Join each ``entry`` to its bucket's ``leader`` (the minimum entry), keeping only compatible pairs."""
    leaders = postings.groupBy("bucket").agg(F.min("entry").alias("leader"))
    return lookup_join(postings, leaders, "bucket", "inner").filter(
        is_compatible(F.col("entry"), F.col("leader"))
    )


def find_cross_label_pairs(
    postings: DataFrame, is_compatible: PairPredicate
) -> DataFrame:
    """Return compatible entry pairs (``one``, ``other``) whose ``label`` differs, once per shared bucket.

    Entries with a bucket's most frequent label are on only one side of the join, so they never pair with each other.
    """
    left, right = F.col("one"), F.col("other")
    label_counts = postings.groupBy(
        "bucket", F.col("entry.label").alias("label")
    ).count()
    most_frequent_label = F.max_by("label", F.struct("count", "label")).alias(
        "commonest"
    )
    multi_label_buckets = (
        label_counts.groupBy("bucket")
        .agg(most_frequent_label, F.count("*").alias("labels"))
        .filter("labels > 1")
    )
    minority_postings = lookup_join(
        postings, multi_label_buckets, "bucket", "inner"
    ).filter("entry.label != commonest")
    pairs = minority_postings.withColumnRenamed("entry", "one").join(
        postings.withColumnRenamed("entry", "other"), "bucket"
    )
    is_canonical_pair = (right["label"] == F.col("commonest")) | (
        left["label"] < right["label"]
    )
    return pairs.filter(is_canonical_pair & is_compatible(left, right)).select(
        "one", "other"
    )


def label_connected_components(
    df: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Set each row's ``label`` to the minimum node reachable from its ``node_col`` through ``edges``."""
    components = connected_components(edges).withColumnRenamed("node", node_col)
    return (
        lookup_join(df, components, node_col)
        .withColumn("label", F.coalesce("component", node_col))
        .drop("component")
    )
