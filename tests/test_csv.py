"""Headed CSV files that many tasks read at once."""

import csv
import random

import pytest

from tabrisk.sources.csv import OPTIONS, csv_records, ends_in_quotes, infer_types, read_raw_csv

PARTS = ["a", "1.5", " ", ",", '"', "\n", "\n\n", '""', "é", "5\" pipe", "NA"]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_small_blocks_give_the_same_rows(spark, scratch, line_end):
    """Made-up cells with quotes, commas and line ends, of which some are longer than a block."""
    draw = random.Random(4)
    cells = lambda: ["".join(draw.choices(PARTS, k=draw.choice([0, 1, 3, 60]))) for _ in range(3)]
    for name in "ab":
        with open(f"{scratch}/{name}.csv", "w", newline="") as file:
            out = csv.writer(file, lineterminator=line_end)
            # Spark's own reader takes the first line end, in quotes or not, for that of the records.
            out.writerow(["x", "two\nlines" if line_end == "\n" else "two", "z.z"])
            out.writerows([str(i), *cells()[1:]] for i in range(150))
    whole = spark.read.options(**OPTIONS).csv(scratch)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        found = read_raw_csv(spark, scratch)
        assert found.columns == whole.columns
        assert spark.read.text(scratch).rdd.getNumPartitions() > 50
        assert rows_of(found) == rows_of(whole) and found.count() == 300
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_quotes_count_only_where_fields_begin():
    assert [ends_in_quotes(line, False) for line in ('a,"b', 'a,b"c', '"a""', '"a"",b"', '"a"x,"', "")] == [True, False, True, False, True, False]
    assert [ends_in_quotes(line, True) for line in ("a", 'a"', 'a","', 'a"",b', "")] == [True, False, True, True, True]


def test_files_without_rows(spark, scratch):
    for name, text in (("header", "a,b\n"), ("gaps", "a,b\n\n1,2\n\n\n3,\n")):
        with open(f"{scratch}/{name}.csv", "w") as file:
            file.write(text)
    assert read_raw_csv(spark, f"{scratch}/header.csv").collect() == []
    assert [r["record"] for r in csv_records(spark, f"{scratch}/gaps.csv").collect()] == ["1,2", "3,"]


def test_the_widest_value_tells_a_columns_type(spark):
    cells = {"whole": ["1", "-2", None], "huge": ["1", "99999999999999999999", None], "mixed": ["1", "2.5", "1e3"], "code": ["1", "1D", "2.5"], "none": [None] * 3}
    table = spark.createDataFrame(list(zip(*cells.values())), ", ".join(f"{name} string" for name in cells))
    assert infer_types(table) == {"whole": "bigint", "huge": "double", "mixed": "double", "code": "string", "none": "string"}
