"""From text files to forecasts and back: every number, id and line number is kept."""

import pytest
from metergrid.sources.text_files import numbered_lines


@pytest.fixture
def small_blocks(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_lines_keep_their_numbers_across_blocks(spark, small_blocks, tmp_path):
    names = {"in/day 1/a+b.csv": 2000, "in/b%20c.csv": 3, "c.csv": 0}
    for name, n in names.items():
        path = tmp_path / "files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{name} {i}{'\r' if i % 2 else ''}\n" for i in range(1, n + 1)).encode())
    lines = numbered_lines(spark, str(tmp_path / "files"), str(tmp_path / "lines"))
    assert spark.read.parquet(str(tmp_path / "lines")).select("file_name", "block").distinct().count() > 20
    assert {(r.file_name, r.line_no, r.line) for r in lines.collect()} == {(f, i, f"{f} {i}") for f, n in names.items() for i in range(1, n + 1)}
