"""Read volume and stored output for change feeds with too many keys for an IN list or broadcast."""

from datetime import date

import pytest

from tests.support import (
    assert_matches_sql,
    collect_sorted,
    make_change_record,
    claim,
    connect_duckdb,
    create_table_df,
    measured,
    member,
    write_source,
)
from wardlens.operators import joins
from wardlens.operators.frames import create_small_df
from wardlens.plans import feed, feed_sql
from wardlens.schema import BIGINT, INT, struct
from wardlens.sources.claim_store import ClaimStore
from wardlens.sources.versioned_table import VersionedTable


@pytest.fixture
def many_keys(monkeypatch, without_broadcast):
    monkeypatch.setattr(joins, "_MAX_LISTED_KEYS", 0)


@pytest.fixture
def full_sieve(monkeypatch, many_keys):
    monkeypatch.setattr(joins, "sift", lambda df, *_: (df, df.limit(0)))


def test_each_batch_scans_stored_claims_once_and_shuffles_few_rows(
    spark, tmp_path, many_keys
):
    num_claims = 20_000
    claims = create_table_df(
        spark, "claims", [claim(f"C{n}") for n in range(num_claims)]
    )
    store = ClaimStore(spark, str(tmp_path)).start_from(claims)
    for minute in (0, 1):
        batch = [
            make_change_record(100 * minute + n, minute, "correct", f"C{n}")
            for n in range(100)
        ]
        with measured(spark) as metrics:
            store.apply(create_table_df(spark, "claim_feed", batch))
        assert metrics["read"] < 1.2 * num_claims
        assert metrics["shuffled"] < num_claims / 5


def test_tombstones_only_replaced_rows_despite_prefilter_false_positives(
    spark, tmp_path, full_sieve
):
    claims = [claim("twice"), claim("twice", "M2", service_date=None), claim("", None)]
    claims += [claim("kept"), claim("kept"), claim(None), dict.fromkeys(claim())]
    correction = make_change_record(
        1, 5, "correct", "twice", member_id="M3", service_date=date(2025, 7, 1)
    )
    first_batch = [
        correction,
        correction,
        make_change_record(2, 5, "void", None),
        make_change_record(3, 5, "submit", "new"),
    ]
    second_batch = [
        make_change_record(4, 6, "void", "twice"),
        make_change_record(5, 0, "void", "new"),
        make_change_record(6, 0, "void", ""),
    ]
    store = ClaimStore(spark, str(tmp_path)).start_from(
        create_table_df(spark, "claims", claims)
    )
    for batch in (first_batch, second_batch, []):
        store.apply(create_table_df(spark, "claim_feed", batch))
    tombstones_df = store.table.changes().filter("is_marker")
    assert collect_sorted(
        tombstones_df.select("version", "claim_id", "member_id", "service_month")
    ) == [
        (1, "twice", "M1", "2025-03"),
        (1, "twice", "M2", None),
        (2, "", None, "2025-03"),
        (2, "twice", "M3", "2025-07"),
    ]
    source = write_source(
        tmp_path / "in", claims=claims, claim_feed=first_batch + second_batch
    )
    assert_matches_sql(store.claims(), connect_duckdb(source), feed_sql.MERGED_CLAIMS)
    assert collect_sorted(store.quarantine.read().select("feed_id")) == [(2,)]


def test_prefilter_matches_null_keys_and_narrower_key_types(spark, tmp_path, many_keys):
    schema = struct(key=BIGINT, value=INT)
    table = VersionedTable(spark, str(tmp_path), schema, "key", remembered=["value"])
    table.upsert(create_small_df(spark, [(1, 1), (2, 2), (None, 3)], schema))
    table.upsert(create_small_df(spark, [(1, 4), (None, 5)], "key int, value int"))
    assert collect_sorted(
        table.changes().filter("is_marker").select("key", "value")
    ) == [(1, 1), (None, 3)]


def test_member_refresh_merges_claims_and_mart_once(spark, tmp_path, many_keys):
    num_claims, output_dir = 20_000, f"{tmp_path}/out"
    claims = [claim(f"C{n}", f"M{n}") for n in range(num_claims)]
    source = write_source(
        tmp_path / "in",
        members=[member()],
        claims=claims,
        claim_feed=[make_change_record(n, 0, "correct", f"C{n}") for n in range(100)],
    )
    ClaimStore(spark, output_dir).start_from(create_table_df(spark, "claims", claims))
    with measured(spark) as metrics:
        mart = feed.refresh_member_rollup_from_feed(spark, source, output_dir).collect()
    assert len(mart) == num_claims - 99
    # Expect five scans of the claims and six of the mart.
    assert metrics["read"] < 11.5 * num_claims
    # Every member is shuffled to build the initial mart and to flag the result, but not to update it.
    assert metrics["shuffled"] < 2.5 * num_claims


def test_rewrites_only_affected_members_despite_prefilter_false_positives(
    spark, tmp_path, full_sieve
):
    claims = [
        claim("C1", "left"),
        claim("C2", None),
        claim("C3", "twice"),
        claim("C3", "twice"),
    ]
    claims += [claim(None, "twice"), claim("C4", "idle"), dict.fromkeys(claim())]
    correction = make_change_record(1, 0, "correct", "C1", member_id="twice")
    changes = [
        correction,
        correction,
        make_change_record(2, 0, "correct", "C2", member_id=""),
    ]
    changes += [make_change_record(3, 0, "submit", None, member_id="idle")]
    members = [
        member(member_id) for member_id in ("left", "twice", "twice", "idle", None)
    ]
    source = write_source(
        tmp_path / "in", members=members, claims=claims, claim_feed=changes
    )
    mart = feed.refresh_member_rollup_from_feed(spark, source, str(tmp_path))
    assert_matches_sql(mart, connect_duckdb(source), feed_sql.REFRESHED_MEMBER_ROLLUP)
    written_df = spark.read.parquet(f"{tmp_path}/member_rollup/patches/*").filter(
        "NOT is_marker"
    )
    assert collect_sorted(written_df.select("member_id")) == [
        ("",),
        ("twice",),
        ("twice",),
    ]
