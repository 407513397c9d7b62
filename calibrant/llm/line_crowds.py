"""Compare the lines in hot buckets without materialising all their pairs.

Lines known to be connected share a component ``label``. A *minority* line (``is_stray``) does not have its
bucket's dominant label, and only pairs that include one can merge two components. Overlapping buckets are
merged into a *hot group* (``crowd``), so lines that share many buckets are compared once. Each hot group is
split into *tiles*. A tile compares a block of the group's minority lines (the left side, ``guests``) with a
block of all its lines (the right side, ``hosts``).

A line's text is shuffled once per tile instead of once per pair. Tasks skip pairs they have already connected
and emit only links that merge components. No link between components is missed, so dissimilar lines that
share a bucket still cost one comparison per pair.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calibrant.llm.edit_distance import EncodedTexts
from calibrant.llm.steps import store
from calibrant.llm.words import popcount
from calibrant.operators.joins import lookup_join

# A line's weight is its length plus a fixed per-row overhead, which limits a block to about 2,000 lines.
ROW_WEIGHT, BLOCK_WEIGHT = 256, 2**19
BLOCKS_PER_TASK = 8
PAIRS_PER_BATCH = 2**14


def build_hot_groups(members: DataFrame) -> DataFrame:
    """Return one row per ``line`` and hot group, given rows of bucket, line, label, size and simhash."""
    weight = F.col("size") + ROW_WEIGHT
    by_label = members.groupBy("bucket", "label").agg(F.sum(weight).alias("weight"))
    bucket_stats = by_label.groupBy("bucket").agg(
        F.max_by("label", F.struct("weight", "label")).alias("prevailing"),
        _tile_grid(F.sum("weight"), F.sum("weight") - F.max("weight")).alias("alone"),
    )
    postings = lookup_join(
        members, bucket_stats.filter("alone.guests > 0"), "bucket", "inner"
    )
    postings = store(
        postings.withColumn("is_stray", F.col("label") != F.col("prevailing")).drop(
            "prevailing"
        )
    )

    # A bucket's anchor is the highest-weight bucket that contains any of its lines.
    largest_bucket = F.max(F.struct("alone.hosts", "bucket")).over(
        Window.partitionBy("line")
    )
    anchor_candidates = postings.select("bucket", largest_bucket.alias("offer"))
    anchors = anchor_candidates.groupBy("bucket").agg(
        F.max("offer")["bucket"].alias("anchor")
    )
    anchored = store(lookup_join(postings, anchors, "bucket", "inner"))

    # Merge buckets that share an anchor, unless they overlap so little that merging would shuffle more text.
    is_minority = F.max("is_stray").alias("is_stray")
    by_line = anchored.groupBy("anchor", "line", "size").agg(
        is_minority, F.sum(shuffle_weight("alone")).alias("apart")
    )
    merged_grid = _tile_grid(
        F.sum(weight), F.sum(F.when(F.col("is_stray"), weight))
    ).alias("together")
    merged = by_line.groupBy("anchor").agg(merged_grid, F.sum("apart").alias("apart"))
    merged = merged.filter(
        "together.hosts * together.rows + together.guests * (together.columns - 1) <= apart"
    )
    is_unmerged = F.col("together").isNull()
    group_id = F.xxhash64(
        is_unmerged, F.when(is_unmerged, F.col("bucket")).otherwise(F.col("anchor"))
    ).alias("crowd")
    with_grids = lookup_join(anchored, merged, "anchor")
    lines = with_grids.groupBy(
        group_id,
        F.coalesce("together", "alone").alias("extent"),
        "line",
        "label",
        "size",
    )
    return lines.agg(
        is_minority,
        F.collect_list(F.struct("bucket", "simhash", "is_stray")).alias("postings"),
    )


def shuffle_weight(grid_col: str = "extent") -> Column:
    """Return the total weight of a ``build_hot_groups`` row across all the tiles it is replicated to."""
    extra_copies = F.when(F.col("is_stray"), F.col(grid_col)["columns"] - 1).otherwise(
        0
    )
    return (F.col("size") + ROW_WEIGHT) * (F.col(grid_col)["rows"] + extra_copies)


def assign_tiles(hot_groups: DataFrame, chunk_index: int, n_chunks: int) -> DataFrame:
    """Add tile assignments (``seats``) for one of ``n_chunks`` chunks of tiles, dropping rows that have none."""
    n_rows = F.col("extent.rows")
    n_columns = F.col("extent.columns")
    line_row, line_column = (
        F.pmod(F.xxhash64("line"), count) for count in (n_rows, n_columns)
    )

    def build_assignment(row: Column, column: Column) -> Column:
        is_left = F.col("is_stray") & (row == line_row)
        is_right = column == line_column
        tile = F.xxhash64("crowd", row * n_columns + column)
        return F.struct(
            tile.alias("tile"), is_left.alias("is_guest"), is_right.alias("is_host")
        )

    column_tiles = F.transform(
        F.sequence(F.lit(0), n_rows - 1), lambda row: build_assignment(row, line_column)
    )
    other_columns = F.array_remove(F.sequence(F.lit(0), n_columns - 1), line_column)
    row_tiles = F.transform(
        other_columns, lambda column: build_assignment(line_row, column)
    )
    assignments = F.when(
        F.col("is_stray"), F.concat(column_tiles, row_tiles)
    ).otherwise(column_tiles)
    chunk_tiles = F.filter(
        assignments,
        lambda assignment: F.pmod(assignment["tile"], F.lit(n_chunks)) == chunk_index,
    )
    return hot_groups.select(
        "line", "label", "size", "postings", chunk_tiles.alias("seats")
    ).filter("size(seats) > 0")


def find_links_in_tiles(
    tiled_lines: DataFrame, weight: int, min_percent: int, max_bits: int
) -> DataFrame:
    """Return links between labels, given ``assign_tiles`` rows with their ``text`` and their total shuffle ``weight``.

    The links connect all labels with similar lines that share a bucket in which their ``simhash`` Hamming
    distance is at most ``max_bits``.
    """
    n_tasks = max(
        -(-weight // (BLOCKS_PER_TASK * BLOCK_WEIGHT)),
        tiled_lines.sparkSession.sparkContext.defaultParallelism,
    )

    def find_task_links(assignments: pa.Table) -> pa.Table:
        assignments = assignments.sort_by("tile")
        candidates = _iter_candidate_pairs(assignments, min_percent, max_bits)
        links = find_spanning_links(
            candidates,
            assignments["label"].to_numpy(),
            assignments["text"].to_pylist(),
            min_percent,
        )
        return pa.table(
            dict(zip(("line", "other"), np.array(links, np.int64).reshape(-1, 2).T))
        )

    assignments = tiled_lines.select(
        "label", "size", "text", "postings", F.inline("seats")
    )
    with_task_id = assignments.withColumn(
        "task", F.pmod(F.xxhash64("tile"), F.lit(n_tasks)).cast("int")
    )
    return (
        with_task_id.repartitionById(n_tasks, "task")
        .groupBy("task")
        .applyInArrow(find_task_links, "line long, other long")
    )


def find_spanning_links(
    candidates: Iterable[np.ndarray],
    labels: np.ndarray,
    texts: list[str],
    min_percent: int,
) -> list[tuple[int, int]]:
    """Return label pairs that form a spanning forest of the similar ``candidates``, given as (2, n) index arrays."""
    unique_labels, label_indices = np.unique(labels, return_inverse=True)
    encoded_texts = EncodedTexts(texts)
    roots = np.arange(len(unique_labels))
    links = []
    for pairs in _batch_candidates(candidates):
        pairs = pairs[:, np.not_equal(*roots[label_indices[pairs]])]
        for left, right in label_indices[
            pairs[:, encoded_texts.similar(pairs, min_percent)]
        ].T.tolist():
            if roots[left] != roots[right]:
                roots[roots == roots[left]] = roots[right]
                links.append((int(unique_labels[left]), int(unique_labels[right])))
    return links


def _tile_grid(total_weight: Column, minority_weight: Column) -> Column:
    """Return a struct of a hot group's total and minority weights and the dimensions of its tile grid."""
    n_columns = F.ceil(total_weight / BLOCK_WEIGHT).alias("columns")
    n_rows = F.ceil(minority_weight / BLOCK_WEIGHT).alias("rows")
    return F.struct(
        total_weight.alias("hosts"), minority_weight.alias("guests"), n_columns, n_rows
    )


def _iter_candidate_pairs(
    assignments: pa.Table, min_percent: int, max_bits: int
) -> Iterator[np.ndarray]:
    """Yield each tile's compatible (left, right) index pairs that share a bucket. Input must be sorted by tile."""
    column_names = "tile", "label", "size", "is_guest", "is_host"
    tiles, labels, sizes, is_left, is_right = (
        assignments[name].to_numpy() for name in column_names
    )
    postings = assignments["postings"].combine_chunks()
    row_indices = postings.value_parent_indices().to_numpy()
    buckets, hashes, is_minority = (
        field.to_numpy(zero_copy_only=False) for field in postings.flatten().flatten()
    )
    for start, end in _runs(tiles):
        postings_start, postings_end = row_indices.searchsorted([start, end])
        by_bucket = postings_start + buckets[postings_start:postings_end].argsort()
        pair_mask = np.zeros((end - start, end - start), bool)
        for bucket_start, bucket_end in _runs(buckets[by_bucket]):
            members = by_bucket[bucket_start:bucket_end]
            left = members[is_left[row_indices[members]] & is_minority[members]][
                :, None
            ]
            right = members[is_right[row_indices[members]]]
            # A pair of minority lines appears in both orders, so keep only the one with the lower label on the left.
            is_candidate = ~is_minority[right] | (
                labels[row_indices[left]] < labels[row_indices[right]]
            )
            if hashes[members].any():
                is_candidate &= popcount(hashes[left] ^ hashes[right]) <= max_bits
            pair_mask[
                row_indices[left] - start, row_indices[right] - start
            ] |= is_candidate
        pairs = np.stack(pair_mask.nonzero()) + start
        yield pairs[
            :,
            100 * np.minimum(*sizes[pairs]) >= min_percent * np.maximum(*sizes[pairs]),
        ]


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    return pairwise(
        [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
    )


def _batch_candidates(candidates: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = np.zeros((2, 0), np.int64)
    for pairs in candidates:
        buffer = np.concatenate([buffer, pairs], axis=1)
        while buffer.shape[1] >= PAIRS_PER_BATCH:
            yield buffer[:, :PAIRS_PER_BATCH]
            buffer = buffer[:, PAIRS_PER_BATCH:]
    yield buffer
