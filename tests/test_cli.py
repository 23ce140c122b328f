"""The command-line catalogue lists every query and runs one into Parquet."""

import pyarrow.parquet as pq

from tabrisk.__main__ import catalogue, main


def test_cli_writes_the_result(spark, small_folder, scratch):
    assert main(["fraud_rate_by_hour", small_folder, f"{scratch}/out"]) == 0
    assert pq.read_table(f"{scratch}/out").num_rows == 24
    assert main(["no_such_query", small_folder, f"{scratch}/x"]) == 2
