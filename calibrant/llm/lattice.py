"""Subword tokenization as a minimum-cost path through a lattice, built and decoded with DataFrame operations.

Spark interprets higher-order functions, so edges and paths are flat integer arrays to minimize overhead.
A *step* packs a piece's end position, width and id into one integer that is greater than any cost. An edge
is its step followed by its costs. A path is its costs followed by its steps, so paths compare by cost.
"""

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calibrant.llm.arrays import constant_array
from calibrant.llm.piece_model import PieceModel

STEP = 2**62
END_SHIFT, WIDTH_SHIFT, FIELD = 48, 32, 2**12 - 1
NO_PIECE_ID = 2**31 - 1


def tokenize_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize distinct ``words`` (a single ``word`` column, from ``model.split``) into piece ``ids``.

    Substrings up to the maximum piece length are joined to the piece table, which is broadcast
    because the model's size is fixed. No shuffle is needed if the input is already partitioned by ``word``.
    """
    max_piece_len = pc.max(pc.utf8_length(model.table["piece"])).as_py()
    start, width = F.col("start"), F.col("width")
    starts = words.select(
        "word", F.explode(F.sequence(F.lit(0), F.length("word") - 1)).alias("start")
    )
    suffixes = starts.withColumn("tail", F.substring("word", start + 1, max_piece_len))
    substrings = suffixes.withColumn(
        "width", F.explode(F.sequence(F.lit(1), F.length("tail")))
    )

    pieces = F.broadcast(words.sparkSession.createDataFrame(model.table))
    matched = substrings.join(
        pieces, F.substring("tail", 1, width) == F.col("piece"), "left"
    )
    step = (
        STEP
        + (start + width) * 2**END_SHIFT
        + width * 2**WIDTH_SHIFT
        + F.coalesce("id", F.lit(NO_PIECE_ID))
    )
    costs = F.coalesce("costs", F.array())
    edge = F.array_prepend(
        (
            F.transform(costs, lambda merge_cost: merge_cost + start)
            if model.is_bpe
            else costs
        ),
        step,
    )
    lattices = (
        matched.filter("id IS NOT NULL OR width = 1")
        .groupBy("word")
        .agg(F.collect_list(edge).alias("edges"))
    )

    best_path = _viterbi(F.sort_array("edges"), model.is_bpe, max_piece_len)
    paths = lattices.select(
        "word", F.filter(best_path, lambda entry: entry >= STEP).alias("steps")
    )
    tokenized = paths.withColumn("ids", F.transform("steps", _piece_id))
    has_unknown = F.array_contains("ids", NO_PIECE_ID)
    return tokenized.select(
        "word",
        F.when(has_unknown, _ids_with_byte_fallback(model))
        .otherwise(F.col("ids"))
        .alias("ids"),
    )


def _viterbi(edges: Column, is_bpe: bool, max_piece_len: int) -> Column:
    """Find the minimum-cost path through ``edges``, which must be sorted by end position and width.

    The accumulator holds the best paths to the last few positions, most recent first.
    """

    def extend_path(path: Column, edge: Column, is_character: bool = False) -> Column:
        if is_bpe:
            return (
                F.array_append(path, edge[0])
                if is_character
                else F.sort_array(F.concat(path, edge))
            )
        total_cost = path[0] + F.coalesce(F.get(edge, 1), F.lit(0))
        return F.concat(
            F.array(total_cost), F.slice(path, 2, F.size(path)), F.array(edge[0])
        )

    def relax_edge(paths: Column, edge: Column) -> Column:
        width = F.shiftright(edge[0], WIDTH_SHIFT).bitwiseAND(FIELD)
        # The first edge ending at a position is a single character; wider edges can only improve on its path.
        initialized = F.array_prepend(
            paths, extend_path(paths[0], edge, is_character=True)
        )
        relaxed = F.array_prepend(
            F.slice(paths, 2, max_piece_len),
            F.least(paths[0], extend_path(paths[width], edge)),
        )
        return F.when(width == 1, initialized).otherwise(relaxed)

    return F.aggregate(edges, F.lit([[0]]).cast("array<array<long>>"), relax_edge)[0]


def _piece_id(step: Column) -> Column:
    return step.bitwiseAND(NO_PIECE_ID).cast("int")


def _ids_with_byte_fallback(model: PieceModel) -> Column:
    """Convert ``steps`` to ids. Out-of-vocabulary characters use byte ids if available, otherwise the unknown id."""

    def step_to_ids(step: Column) -> Column:
        character = F.substring(
            "word", F.shiftright(step, END_SHIFT).bitwiseAND(FIELD), 1
        )
        hex_bytes = F.regexp_extract_all(F.hex(character), F.lit(".."), 0)
        byte_ids = constant_array(model.byte_ids).cast("array<int>")
        char_byte_ids = F.transform(
            hex_bytes, lambda hex_byte: byte_ids[F.conv(hex_byte, 16, 10).cast("int")]
        )
        fallback_ids = char_byte_ids if model.byte_ids else F.lit([model.unknown_id])
        return F.when(_piece_id(step) == NO_PIECE_ID, fallback_ids).otherwise(
            F.array(_piece_id(step))
        )

    return F.flatten(F.transform("steps", step_to_ids))
