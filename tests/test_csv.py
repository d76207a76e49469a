"""Tests for CSV export, round trips and file ingestion. The malformed lines are synthetic."""

import csv
import io
import itertools
import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import substring_index

from tests.support import (
    collect_sorted,
    claim,
    collect_dicts,
    connect_duckdb,
    evaluate_expression,
    make_file_lines,
    member,
    read_json,
    write_source,
)
from wardlens.errors import MissingColumns, MissingInput
from wardlens.functions import csv_text
from wardlens.plans import deliveries, feed, quality, requests
from wardlens.schema import DATE, DOUBLE, INT, MEMBERS, TIMESTAMP
from wardlens.session import settings
from wardlens.sources import csv_files
from wardlens.sources.tables import read_table

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    "a,b",
    '"',
    '""',
    'a"b',
    "a\nb",
    "a\r\nb",
    "\r",
    "a\\",
    '\\"',
]
EDGE_CASE_STRINGS += ["\\N", "#x", "\0", "é\xa0😀", "\t", "NA", "null", "x" * 30_000]


def test_field_splitting_matches_python_csv_module(spark):
    lines = [
        "".join(chars)
        for n in range(1, 8)
        for chars in itertools.product('a," ', repeat=n)
    ]
    lines += ['"' + 'x""' * 50_000 + '",b', "," * 50_000 + '""']
    fields = f"transform({csv_text.split_fields('x')}, f -> {csv_text.unescape('f')})"
    actual = evaluate_expression(
        spark, f"if({csv_text.has_valid_quoting('x')}, {fields}, NULL)", lines, "string"
    )
    valid_line_pattern = re.compile(r'(?:(?:"(?:[^"]|"")*"|[^",]*),)*')
    assert actual == [
        next(csv.reader([x])) if valid_line_pattern.fullmatch(x + ",") else None
        for x in lines
    ]


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            INT,
            {"3": 3, " +3.00 ": 3, "-0": 0, "0" * 40 + "7": 7, "-2147483648": -(2**31)},
            [
                "3.5",
                "3.",
                "1e2",
                "2147483648",
                "\t3",
                "3\n",
                "٣",
                "1 2",
                "3." + "0" * 40 + "1",
            ],
        ),
        (
            MEMBERS["risk_score_baseline"].dataType,
            {
                "0.00005": Decimal("0.0001"),
                "-0.00005": Decimal("-0.0001"),
                " 9 ": Decimal(9),
            }
            | {"0.00004" + "9" * 60: Decimal(0)},
            ["9.99995", "10", ".5", "$1", "0,5", "1d", "Infinity", "9" * 60],
        ),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29)},
            [
                "2025-02-29",
                "2025-1-02",
                " 2025-01-02",
                "2025-01-02T",
                "01/02/2025",
                "0000-01-01",
            ],
        ),
    ],
)
def test_fields_are_parsed_strictly(spark, kind, readable, unreadable):
    actual = evaluate_expression(
        spark, csv_text.parse_as("x", kind), [*readable, *unreadable], "string"
    )
    assert actual == [*readable.values()] + [None] * len(unreadable)


def test_ingest_maps_columns_by_name_and_quarantines_with_reasons(spark, tmp_path):
    lines = [
        "age,note,member_id,age,Gender",
        "41,x,M1,99,F",
        "",
        "NA",
        '1,"',
        "1,2,3,4,5,6",
    ]
    lines = make_file_lines("a.csv", lines) + make_file_lines("b.csv", ["", "M2"])
    source = write_source(tmp_path / "in", member_files=lines)
    ingested_df = deliveries.ingest_member_files(spark, source, str(tmp_path))
    assert collect_sorted(
        ingested_df.select("line_no", "member_id", "age", "gender")
    ) == [
        (2, "M1", 41, None),
        (4, None, None, None),
    ]
    quarantined_df = spark.read.parquet(
        f"{tmp_path}/ingested_members/outcome=quarantined"
    )
    assert collect_sorted(
        quarantined_df.select("file_name", "line_no", "reason", "line_text")
    ) == [
        ("a.csv", 5, "broken_quoting", '1,"'),
        ("a.csv", 6, "too_many_fields", "1,2,3,4,5,6"),
        ("b.csv", 2, "no_readable_header", "M2"),
    ]
    assert read_table(spark, str(tmp_path), "members").count() == 2


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    contents = {
        "a.csv": [f"line {n}" if n % 7 else "" for n in range(3000)],
        "b.csv": ["only"],
    }
    for name, lines in contents.items():
        (tmp_path / name).write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        lines_df = csv_files.read_lines(spark, str(tmp_path))
    lines_df = lines_df.withColumn("file_name", substring_index("file_name", "/", -1))
    expected = [
        line
        for name, lines in contents.items()
        for line in make_file_lines(name, lines)
    ]
    assert collect_dicts(lines_df.orderBy("file_name", "line_no")) == expected


def test_raw_file_ingestion_matches_line_table_ingestion(spark, tiny_tables, tmp_path):
    csv_dir = tmp_path / "claim_files.csv"
    csv_dir.mkdir()
    lines = sorted(read_table(spark, tiny_tables, "claim_files").collect())
    for name, file_lines in itertools.groupby(lines, key=lambda line: line.file_name):
        (csv_dir / name).write_text(
            "".join(f"{line.line_text}\n" for line in file_lines), encoding="utf-8"
        )
    from_files = deliveries.ingest_claim_files(spark, str(tmp_path)).drop("file_name")
    from_table = deliveries.ingest_claim_files(spark, tiny_tables).drop("file_name")
    assert collect_sorted(from_files) == collect_sorted(from_table)


def test_read_table_supports_csv(spark, tmp_path):
    rows = [
        member("M1", region="West, far"),
        member("M2", age="NA", enrollment_date="soon"),
    ]
    with open(tmp_path / "members.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, ["extra", *reversed(MEMBERS.names)])
        writer.writeheader()
        writer.writerows(rows)
    expected = [rows[0], member("M2", age=None, enrollment_date=None)]
    assert collect_dicts(read_table(spark, str(tmp_path), "members")) == expected
    with pytest.raises(MissingColumns, match="claim_id, service_date"):
        read_table(spark, {"claims": f"{tmp_path}/members.csv"}, "claims")
    with pytest.raises(MissingInput, match="claims"):
        read_table(spark, str(tmp_path), "claims")


def test_blank_and_duplicate_headers_get_unique_names(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",age,Age\n0,41,42\n")
    preview_df = deliveries.preview_csv(spark, path=f"{tmp_path}/a.csv")
    assert collect_dicts(preview_df) == [{"_0": 0, "age": 41, "Age_2": 42}]


def test_schema_is_inferred_from_all_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "n,with gap,a.b,day,stray\n1,2,1.5,2025-01-02,3\n 2,NA,2,,x\n"
    )
    df = csv_files.read_inferred(spark, f"{tmp_path}/a.csv")
    assert [data_type for _, data_type in df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
        "string",
    ]
    assert df.collect() == [(1, 2.0, 1.5, "2025-01-02", "3"), (2, None, 2.0, None, "x")]


def test_csv_feeds_requests_and_models_match_parquet(spark, tiny_tables, tmp_path):
    tables = ("claims", "claim_feed", "score_requests", "risk_model")
    for table in tables:
        connect_duckdb(tiny_tables).execute(f"COPY {table} TO '{tmp_path}/{table}.csv'")
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        for table in tables:
            dfs = [
                read_table(spark, source, table)
                for source in (str(tmp_path), tiny_tables)
            ]
            non_string_cols = [
                name for name, data_type in dfs[0].dtypes if data_type != "string"
            ]
            assert collect_sorted(dfs[0].select(*non_string_cols)) == collect_sorted(
                dfs[1].select(*non_string_cols)
            )
    responses, merged = (
        [job(spark, source) for source in (str(tmp_path), tiny_tables)]
        for job in (requests.answer_score_requests, feed.merge_claim_feed)
    )
    assert collect_sorted(responses[0]) == collect_sorted(responses[1])
    assert collect_sorted(merged[0]["claim_id", "paid_amount"]) == collect_sorted(
        merged[1]["claim_id", "paid_amount"]
    )


def test_parses_timestamps_and_doubles_and_rejects_unsupported_types(spark):
    timestamps = [
        "1970-01-01 00:01:00",
        "1970-01-01T01:01:00.0+01:00",
        "1970-01-01T00:01:00Z",
        "60",
    ]
    seconds_expr = f"unix_seconds({csv_text.parse_as('x', TIMESTAMP)})"
    assert evaluate_expression(spark, seconds_expr, timestamps, "string") == [
        60,
        60,
        60,
        None,
    ]
    doubles = evaluate_expression(
        spark, csv_text.parse_as("x", DOUBLE), ["-1.5E-3", "1d"], "string"
    )
    assert doubles == [-0.0015, None]
    with pytest.raises(TypeError, match="no rule"):
        csv_text.parse_as("x", MEMBERS)


def test_malformed_lines_fail_validation_without_failing_job(spark, tmp_path):
    valid_line = ",".join(map(str, member().values()))
    short_line = valid_line.replace("M1", "M2").rpartition(",")[0]
    long_line = f"{valid_line},x"
    unclosed_line = 'M3,"40'
    lines = [
        "\ufeff" + ",".join(member()),
        unclosed_line,
        valid_line,
        short_line,
        long_line,
    ]
    (tmp_path / "members.csv").write_text("\n".join(lines), encoding="utf-8")
    source = write_source(tmp_path, claims=[claim()])
    report_path = tmp_path / "reports/today.json"
    checks_df = quality.validation_report(
        spark, source, f"{tmp_path}/out", report_path=str(report_path)
    )
    assert checks_df.filter("check_name = 'no_missing_values'").first()[2:] == (
        17,
        False,
        "FAIL",
        4,
        1,
    )
    assert read_json(report_path)["summary"]["status"] == "FAIL"
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantined_lines")
    assert collect_sorted(quarantined_df) == [
        (long_line, "members"),
        (unclosed_line, "members"),
    ]
