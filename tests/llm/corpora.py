"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "th er on an re he in ed nd ha at en es of or nt ea ti to it st io le is ou ar as de rt ve".split()
SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "doc doc_key text_key n size shard slot score label group line word ids spans kept place first parts".split()


def words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate text with ten words per sentence and four sentences per line."""
    tokens = words(seed, num_words)
    sentences = [
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


def make_near_duplicate(text: str, num_edits: int, seed: int) -> str:
    """Create a near duplicate by randomly replacing, deleting or inserting words."""
    rng, tokens = random.Random(seed), text.split(" ")
    for new_word in words(-seed, num_edits):
        i = rng.randrange(len(tokens))
        tokens[i : i + 1] = rng.choice([[new_word], [], [new_word, tokens[i]]])
    return " ".join(tokens)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blanks, very long text and words, duplicate rows and ids, and special characters."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\n \x0b"),
        (9004, generate_prose(9004, 30_000)),
        (9005, "x" * 3000 + " " + "é" * 500),
        (9006, generate_prose(9006)),
        (9006, generate_prose(9006)),
        (9007, generate_prose(9007)),
        (9007, generate_prose(9008)),
        (None, generate_prose(9009)),
        (None, None),
        (-5, "Ünï çode 😀 \x00nul İSTANBUL ẞ 漢字かな end"),
        (9010, generate_prose(9010), None, None, None),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], clashing: bool = False
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs or full five-column rows."""
    full_rows = [
        row if len(row) == 5 else (*row, "en", "web", len(row[1] or "")) for row in rows
    ]
    docs = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(SCHEMA.names, row)) for row in full_rows], SCHEMA
        )
    )
    return (
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
        if clashing
        else docs
    )


def find_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    """Label each node with the minimum node id in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def get_executed_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
