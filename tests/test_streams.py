"""Streams resume after a stop, and take in late and repeated rows."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.support import (
    assert_matches_sql,
    collect_sorted,
    make_batch_request,
    make_change_record,
    claim,
    constant_model,
    connect_duckdb,
    features,
    member,
    make_request,
    write_rows,
    write_source,
)
from wardlens.errors import ChangedInput
from wardlens.plans import feed_sql, marts_sql, requests_sql, streams, streams_sql
from wardlens.streaming import claims, requests
from wardlens.streaming.arrivals import stream_table
from wardlens.streaming.repeats import deduplicate_stream
from wardlens.streaming.sinks import start

EXPECTED = {
    streams.score_request_stream: requests_sql.SCORED_RECORDS,
    streams.stream_hourly_risk_mix: streams_sql.HOURLY_RISK_MIX,
    streams.stream_merge_claim_feed: feed_sql.MERGED_CLAIMS,
    streams.stream_utilization_monthly: marts_sql.UTILIZATION_MONTHLY,
    streams.stream_validate_claim_feed: streams_sql.CHECKED_CHANGES,
    streams.stream_score_claims: streams_sql.SCORED_CHANGES,
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_a_stop_between_write_and_commit_doubles_nothing(
    spark, tiny_tables, tmp_path, monkeypatch, job
):
    register = DataStreamWriter.foreachBatch
    written = []

    def stop_once(writer, write_batch):
        def write_then_stop(rows, batch_no):
            write_batch(rows, batch_no)
            written.append(batch_no)
            if written == [0, 1]:
                raise RuntimeError("stopped on purpose")

        return register(writer, write_then_stop)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", stop_once)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job(spark, tiny_tables, str(tmp_path))
    result = job(spark, tiny_tables, str(tmp_path))
    assert written == [0, 1, 1, 2]
    assert_matches_sql(result, connect_duckdb(tiny_tables), EXPECTED[job])


def test_files_that_land_later_are_taken_in_once(spark, tmp_path):
    source = write_source(tmp_path / "in", members=[member()])
    output = f"{tmp_path}/out"
    first = [
        make_change_record(1, 50_000, "submit", "C1"),
        make_change_record(2, 50_000, "submit", "C2", member_id="M9"),
    ]
    write_rows(f"{source}/claim_feed.parquet/a.parquet", "claim_feed", first)
    assert streams.stream_validate_claim_feed(spark, source, output).count() == 2

    late_file = Path(source, "claim_feed.parquet/b.parquet")
    write_rows(
        late_file, "claim_feed", [*first, make_change_record(0, 0, "correct", "C1")]
    )
    os.utime(late_file, (10**9, 10**9))
    streams.stream_validate_claim_feed(spark, source, output)
    assert collect_sorted(claims.accepted_changes(spark, output).select("feed_id")) == [
        (0,),
        (1,),
    ]
    quarantined = claims.quarantined_changes(spark, output).select(
        "feed_id", "failed_checks"
    )
    assert collect_sorted(quarantined) == [(2, ["claims_member_fk_integrity"])]


def write_csv_rows(path, rows):
    path.parent.mkdir(exist_ok=True)
    lines = [rows[0].keys(), *(row.values() for row in rows)]
    path.write_text("".join(",".join(map(str, line)) + "\n" for line in lines))


def test_a_csv_file_that_lands_later_is_taken_in_once(spark, tmp_path):
    for count, name in enumerate(["a.csv", "b.csv"], start=1):
        write_csv_rows(tmp_path / "claims.csv" / name, [claim()])
        for _ in range(count):
            mart = streams.stream_utilization_monthly(
                spark, str(tmp_path), f"{tmp_path}/out"
            )
            assert collect_sorted(mart.select("total_claims", "total_paid")) == [
                (count, 1200 * count)
            ]


def test_a_single_file_may_grow_but_not_change(spark, tmp_path):
    for count in (1, 2, 2):
        source = write_source(tmp_path, claims=[claim()] * count)
        mart = streams.stream_utilization_monthly(spark, source, f"{tmp_path}/out")
        assert mart.first().total_claims == count
    write_source(tmp_path, claims=[claim(), claim("C2")])
    with pytest.raises(ChangedInput, match="claims.parquet no longer holds"):
        streams.stream_utilization_monthly(spark, source, f"{tmp_path}/out")


def test_a_hot_keys_repeats_are_dropped_before_the_shuffle(spark, tmp_path):
    rows = spark.range(0, 30_000, 1, 3).selectExpr("if(id % 3 = 0, NULL, id) AS key")
    rows.write.parquet(f"{tmp_path}/in")
    arriving = spark.readStream.schema(rows.schema).parquet(f"{tmp_path}/in")
    sizes = []

    def note_size(batch, _):
        sizes.append(batch.count())

    query = start(
        deduplicate_stream(arriving, ["key"]),
        note_size,
        f"{tmp_path}/progress",
        every=None,
    )
    query.awaitTermination()
    assert sizes == [20_001]
    (state,) = query.lastProgress["stateOperators"]
    assert state["customMetrics"]["numDroppedDuplicateRows"] <= 2


def test_a_running_stream_scores_and_quarantines_as_requests_arrive(spark, tmp_path):
    landing = f"{tmp_path}/score_requests.parquet"
    output = f"{tmp_path}/out"
    write_rows(f"{landing}/a.parquet", "score_requests", [make_request(1, "{")])
    arriving = stream_table(spark, str(tmp_path), "score_requests", output)
    query = requests.score_requests(
        arriving, constant_model(0.2), output, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        second = [make_batch_request(2, [features(age=1), features()])]
        write_rows(f"{landing}/.b.parquet", "score_requests", second)
        os.link(f"{landing}/.b.parquet", f"{landing}/b.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(requests.live_scores(spark, output)) == [
        (2, 1, 0.2, "low", "1.0.0")
    ]
    assert collect_sorted(requests.live_quarantine(spark, output)) == [
        (1, None, "unreadable", None, "{"),
        (2, 0, "invalid", ["age"], None),
    ]
