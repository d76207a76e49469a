"""Export row numbers are derived from per-partition counts collected during the write."""

from datetime import date

import pytest
from wardlens.sources import csv_files


def test_row_counts_are_exact_across_many_partitions_including_empty(spark, tmp_path):
    df = spark.range(0, 900, 1, 300).filter("id % 9 >= 4")
    path = f"{tmp_path}/ids.csv"
    partition_counts = csv_files.write_csv_with_counts(df, path)
    assert partition_counts == {
        partition: partition % 3 + 1 for partition in range(300) if partition % 3
    }
    numbered_rows = csv_files.read_csv_with_row_numbers(
        spark, path, df.schema, partition_counts
    ).collect()
    assert sorted(numbered_rows) == list(
        enumerate((n for n in range(900) if n % 9 >= 4), start=1)
    )
