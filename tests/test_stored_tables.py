"""Tests for versioned tables, the claim store and incremental mart refreshes."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    collect_sorted,
    make_change_record,
    claim,
    create_table_df,
    measured,
    member,
    physical_plan,
    write_source,
)
from wardlens.operators.frames import create_small_df
from wardlens.operators.marts import UTILIZATION_MONTHLY, utilization_monthly
from wardlens.plans import feed, marts
from wardlens.schema import INT, TEXT, struct
from wardlens.sources import stored_marts, versioned_table
from wardlens.sources.claim_store import ClaimStore
from wardlens.sources.tables import read_table
from wardlens.sources.versioned_table import VersionedTable

KEY_VALUE_SCHEMA = struct(key=TEXT, value=INT)


class SimulatedFailure(Exception):
    pass


def pairs(spark, *rows):
    return create_small_df(spark, rows, KEY_VALUE_SCHEMA)


def test_upsert_replaces_and_deletes_by_key(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, "key", remembered=["value"]
    )
    table.upsert(pairs(spark, ("a", 1), ("a", 2), ("b", 3), (None, 4), ("", 5)))
    table.upsert(pairs(spark, ("a", 6), (None, 7), ("c", 8), ("c", 8)))
    table.upsert(
        pairs(spark, ("d", 9)), also_remove=pairs(spark, (None, 0), ("b", 0), ("d", 0))
    )
    expected = [("", 5), ("a", 6), ("c", 8), ("c", 8), ("d", 9)]
    assert collect_sorted(table.read()) == expected
    table.compact()
    assert collect_sorted(table.read()) == expected
    assert "Join" not in physical_plan(table.read())
    assert collect_sorted(table.read(version=1, where="value IN (1, 3, 7)")) == [
        ("b", 3),
        (None, 7),
    ]
    changes_df = table.changes(since=1, until=2).drop("version")
    assert collect_sorted(changes_df) == [
        ("b", 3, True),
        ("d", 9, False),
        (None, 7, True),
    ]


def test_patches_are_compacted_into_snapshot_at_limit(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key")
    max_patches = versioned_table.MAX_LIVE_PATCHES
    for i in range(max_patches + 1):
        table.upsert(pairs(spark, (str(i % 2), i)))
    assert sorted(row.value for row in table.read().collect()) == [
        max_patches - 1,
        max_patches,
    ]
    assert "Join" not in physical_plan(table.read())


def test_small_patches_never_rewrite_a_large_table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key")
    table.upsert(
        spark.range(200_000).toDF("value").selectExpr("md5(string(value)) key", "value")
    )
    for i in range(2 * versioned_table.MAX_LIVE_PATCHES + 3):
        deletes_df = pairs(spark, (str(i - 2), 0))
        table.upsert(pairs(spark, ("a", -i), (str(i), -1)), also_remove=deletes_df)
    assert [directory.name for directory in (tmp_path / "snapshots").iterdir()] == [
        "version=0"
    ]
    input_dirs = {Path(file).parent for file in table.read().inputFiles()}
    assert len(input_dirs) < versioned_table.MAX_LIVE_PATCHES
    assert table.read().count() == 200_003
    assert collect_sorted(table.read(where="value < 0")) == [
        ("33", -1),
        ("34", -1),
        ("a", -34),
    ]
    assert collect_sorted(table.read(version=10, where="value < 0")) == [
        ("8", -1),
        ("9", -1),
        ("a", -9),
    ]


def test_single_claim_update_processes_only_affected_months(
    spark, sample_tables, tmp_path, without_broadcast
):
    claims_df = read_table(spark, sample_tables, "claims")
    store = ClaimStore(spark, str(tmp_path)).start_from(claims_df)
    claim_count = claims_df.count()
    monthly_mart = stored_marts.stored_mart(spark, str(tmp_path), UTILIZATION_MONTHLY)
    stored_marts.refresh_monthly(monthly_mart, store)
    updated_claim_id = (
        claims_df.filter("service_date = '2024-06-15' AND claim_id IS NOT NULL")
        .first()
        .claim_id
    )
    with measured(spark) as metrics:
        store.apply(
            create_table_df(
                spark,
                "claim_feed",
                [make_change_record(1, 0, "correct", updated_claim_id)],
            )
        )
        stored_marts.refresh_monthly(monthly_mart, store)
    assert metrics["read"] < claim_count / 3
    with measured(spark) as metrics:
        assert store.claims().count() == claim_count
    assert metrics["shuffled"] < claim_count / 15
    assert collect_sorted(monthly_mart.read()) == collect_sorted(
        utilization_monthly(store.claims())
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key")
    table.upsert(pairs(spark, ("a", 1)))
    failing_df = spark.range(8).selectExpr(
        "'a' key", "if(id = 7, raise_error('lost'), id) value"
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df)
    assert collect_sorted(table.read()) == [("a", 1)]
    table.upsert(pairs(spark, ("a", 2)))
    assert collect_sorted(table.read()) == [("a", 2)]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1)])
def test_merge_keeps_latest_change_regardless_of_batch_order(spark, tmp_path, order):
    changes = [
        make_change_record(1, 1, "submit", "new"),
        make_change_record(2, 1, "correct", "voided"),
        make_change_record(3, 0, "void", None),
        make_change_record(4, 2, "void", "voided"),
        make_change_record(5, 2, "void", "revived"),
        make_change_record(6, 2, "void", "unknown"),
        make_change_record(7, 2, "submit", "revived", member_id="M7"),
        make_change_record(0, 3, "other", "new", member_id="M0"),
    ]
    batches = [changes[:3], changes[3:6], changes[6:]]
    claims = [
        claim(claim_id)
        for claim_id in ("voided", "revived", "revived", None, "kept", "kept")
    ]
    store = ClaimStore(spark, str(tmp_path)).start_from(
        create_table_df(spark, "claims", claims)
    )
    for batch_index in order:
        store.apply(create_table_df(spark, "claim_feed", batches[batch_index]))
        if batch_index == 1:
            store.table.compact()
    assert collect_sorted(store.claims().select("claim_id", "member_id")) == [
        ("kept", "M1"),
        ("kept", "M1"),
        ("new", "M0"),
        ("revived", "M7"),
        (None, "M1"),
    ]
    assert collect_sorted(store.quarantine.read().select("feed_id")) == [(3,)]


@pytest.fixture
def moving_claims(tmp_path):
    claims = [claim(f"C{n}", f"M{n}", service_date=date(2025, n, 9)) for n in (1, 2, 3)]
    changes = [
        make_change_record(
            1, 0, "correct", "C1", member_id="M3", service_date=date(2025, 3, 1)
        ),
        make_change_record(2, 1, "correct", "C1", member_id="M4", service_date=None),
        make_change_record(
            3, 0, "correct", "C2", member_id="M2", service_date=date(2025, 2, 9)
        ),
    ]
    members = [member(f"M{n}") for n in (1, 2, 3, 4, 4)]
    return write_source(
        tmp_path / "in", members=members, claims=claims, claim_feed=changes
    )


def test_refresh_reads_and_rewrites_only_affected_months(
    spark, moving_claims, tmp_path
):
    mart_df = feed.refresh_utilization_from_feed(spark, moving_claims, str(tmp_path))
    expected = [("2025-02", True), ("2025-03", False), (None, True)]
    assert collect_sorted(mart_df.select("service_month", "touched")) == expected
    patch_df = spark.read.parquet(f"{tmp_path}/utilization_monthly/patches/*")
    assert {row.service_month for row in patch_df.collect()} == {
        "2025-01",
        "2025-02",
        None,
    }
    february_df = ClaimStore(spark, str(tmp_path)).claims(
        where="service_month = '2025-02'"
    )
    assert "PartitionFilters: [isnotnull(service_month" in physical_plan(february_df)

    new_changes = [make_change_record(4, 9, "correct", "C3", paid_amount=Decimal(5))]
    write_source(moving_claims, claim_feed=new_changes)
    mart_df = feed.refresh_utilization_from_feed(spark, moving_claims, str(tmp_path))
    assert collect_sorted(
        mart_df.filter("touched").select("service_month", "total_paid")
    ) == [("2025-03", 5.0)]


@pytest.mark.parametrize(
    "job", [feed.refresh_utilization_from_feed, feed.refresh_member_rollup_from_feed]
)
def test_noop_feed_leaves_mart_unchanged(spark, moving_claims, tmp_path, job):
    initial_rows = collect_sorted(job(spark, moving_claims, str(tmp_path)))
    write_source(
        moving_claims, claim_feed=[make_change_record(9, 9, "void", "unknown")]
    )
    assert collect_sorted(job(spark, moving_claims, str(tmp_path))) == [
        (*row[:-1], False) for row in initial_rows
    ]


@pytest.mark.parametrize(
    "stop_at", ["claims/patches", "member_rollup/patches", "nowhere"]
)
def test_interrupted_refresh_can_be_retried(
    spark, moving_claims, tmp_path, monkeypatch, stop_at
):
    original_write_table = versioned_table.write_table

    def write_or_fail(df, path, *args, **kwargs):
        if stop_at in path:
            raise SimulatedFailure
        return original_write_table(df, path, *args, **kwargs)

    with monkeypatch.context() as patcher:
        patcher.setattr(versioned_table, "write_table", write_or_fail)
        try:
            feed.refresh_member_rollup_from_feed(spark, moving_claims, str(tmp_path))
        except SimulatedFailure:
            pass
    mart_df = feed.refresh_member_rollup_from_feed(spark, moving_claims, str(tmp_path))
    expected = [("M2", True), ("M3", False), ("M4", True), ("M4", True)]
    assert collect_sorted(mart_df.select("member_id", "touched")) == expected

    ClaimStore(spark, str(tmp_path)).claims().write.parquet(f"{tmp_path}/merged")
    merged_source = {
        "members": f"{moving_claims}/members.parquet",
        "claims": f"{tmp_path}/merged",
    }
    rebuilt_df = marts.cohort_analysis(spark, merged_source)
    published_df = spark.read.csv(
        f"{tmp_path}/dashboard_cohort_analysis", rebuilt_df.schema, header=True
    )
    assert collect_sorted(published_df) == collect_sorted(rebuilt_df)
