import hashlib
import os
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F
from calibrant.sources.files import fetch_files, build_file_manifest, scan_files
from calibrant.sources.schemas import SCHEMAS
from calibrant.sources.seeds import read_seed, write_seed
from tests.building import make_df
from tests.comparing import assert_same_rows

INCLUDED_FILES = ["a.pdf", "B.PDF", "a b+c%20(1).Pdf", "x[1]{2}#?.pdf"]
IGNORED_FILES = [
    "c.txt",
    "d.pdf.bak",
    ".e.pdf",
    "_f.pdf",
    "_g=1.pdf",
    "old/h.pdf",
    "year=2024/i.pdf",
    "j.pdf/k.pdf",
]


@pytest.fixture
def file_server(tmp_path):
    root_dir = tmp_path / "file server [1]%20"
    for name in [*INCLUDED_FILES, *IGNORED_FILES]:
        (root_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / name).write_bytes(name.encode())
        os.utime(
            root_dir / name,
            (0, datetime(2024, 3, 10, 2, 30, 1, 900_000, timezone.utc).timestamp()),
        )
    (root_dir / "empty.pdf").touch()
    return root_dir


def test_scan_includes_only_top_level_pdfs(spark, file_server):
    modified_at = datetime(2024, 3, 10, 2, 30, 1)
    expected = [
        (name, modified_at, len(name), hashlib.sha256(name.encode()).hexdigest())
        for name in INCLUDED_FILES
    ]
    assert_same_rows(
        build_file_manifest(scan_files(spark, f"{file_server}/")).collect(), expected
    )


def test_fetch_returns_null_for_missing_file(spark, file_server):
    listing_df = scan_files(spark, str(file_server)).replace(
        "a.pdf", "gone.pdf", "file_path"
    )
    fetched_df = fetch_files(listing_df, str(file_server)).select(
        "file_path", F.col("file_bytes").cast("string")
    )
    assert_same_rows(
        fetched_df.collect(),
        [("gone.pdf", None), *((name, name) for name in INCLUDED_FILES[1:])],
    )


def test_seed_values_round_trip_through_csv(spark, tmp_path):
    texts = ["007", " a ", "a,b", '"', 'say "hi"', "a\nb", "a\r\nb", "a\rb", "\n"]
    texts += ["\\", '\\"', "#x", "ñ😀", "\t", "null"]
    numbers = [0.1 + 0.2, 1e-300, float("inf"), float("nan"), -0.0]
    rows = [
        (text, text, numbers[index % 5], date(1 + index * 700, 1, 1))
        for index, text in enumerate(texts)
    ]
    schema = "a string, b string, x double, d date"
    write_seed(
        make_df(schema, [*rows, rows[0], (None,) * 4, ("", "", None, None)]).coalesce(
            1
        ),
        str(tmp_path / "seed"),
    )
    assert_same_rows(
        read_seed(spark, str(tmp_path / "seed"), schema).collect(),
        [*rows, rows[0], *[(None,) * 4] * 2],
    )


# Intentionally malformed CSVs: a non-numeric value, too few fields, too many fields and swapped columns.
@pytest.mark.parametrize(
    "content", ["k,v\n1,a\nx,b\n", "k,v\n1\n", "k,v\n1,a,b\n", "v,k\n1,2\n"]
)
def test_malformed_seed_raises(spark, tmp_path, content):
    (tmp_path / "seed.csv").write_text(content)
    with pytest.raises(Exception, match="MALFORMED_RECORD|CSV header does not conform"):
        read_seed(spark, str(tmp_path / "seed.csv"), "k int, v string").collect()
