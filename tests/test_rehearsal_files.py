"""Tests for the files written by an end-to-end run on synthetic data."""

import gzip

from tests.support import claim, member, part_files, write_source
from wardlens.plans import refresh
from wardlens.schema import CLAIMS


def test_synthetic_run_writes_all_claims_as_gzipped_csv(spark, tmp_path):
    source = write_source(
        tmp_path / "source", members=[member()] * 300, claims=[claim()] * 2000
    )
    summary = refresh.synthetic_run_end_to_end(spark, source, f"{tmp_path}/run").first()
    compressed_parts = [
        path.read_bytes() for path in part_files(tmp_path / "run/synthetic/claims.csv")
    ]
    csv_texts = [gzip.decompress(content).decode() for content in compressed_parts]
    assert {text.partition("\n")[0] for text in csv_texts} == {",".join(CLAIMS.names)}
    assert (
        sum(text.count("\n") - 1 for text in csv_texts) == summary.mart_claims == 2000
    )
    assert sum(map(len, compressed_parts)) < sum(map(len, csv_texts)) / 3
