"""Small synthetic tables with far more dirty data and skew than real ones."""

import csv
import io
import json
import random
from datetime import date, timedelta
from decimal import Decimal

from tests.support import (
    make_batch_request,
    make_change_record,
    claim,
    features,
    make_file_lines,
    member,
    make_request,
    write_rows,
    write_source,
)
from wardlens.schema import CATEGORIES, CLAIMS, FEATURES, MEMBERS, NUMERIC_FEATURES

SKEWED_MEMBER_ID = "M7"
EDGE_CASE_STRINGS = [
    "",
    " ",
    "gold",
    " Gold",
    "Gold\xa0",
    'O\'Neil, "Jr"',
    "a\\b",
    "${x}",
    "a=b",
    "é😀",
]
EDGE_CASE_STRINGS += ["\uffff", "x" * 130]
EDGE_CASE_CELLS = [
    "NA",
    "",
    "null",
    "3.0",
    " 4 ",
    "+2",
    "3.5",
    "1e3",
    "$9",
    "1,5",
    "2025-02-30",
    ".5",
]
EDGE_CASE_CELLS += ["2025-1-2", "99999999999", "0.12345", "-0.0005", "9.99995", "na"]


def _corrupt_row(rng, row):
    for name, value in row.items():
        random_value = rng.random()
        if random_value < 0.015:
            row[name] = None
        elif random_value < 0.03 and isinstance(value, str):
            row[name] = rng.choice(EDGE_CASE_STRINGS)
        elif random_value < 0.03 and isinstance(value, int):
            row[name] = rng.choice([-2, -1, 2, 17, 99, 100, 121])
    return row


def _random_categories(rng, schema):
    return {
        name: rng.choice(CATEGORIES[name])
        for name in schema.names
        if name in CATEGORIES
    }


def _generate_member(rng, index):
    row = member(
        f"M{index}",
        age=rng.randint(16, 102),
        chronic_conditions_count=rng.randint(0, 6),
        risk_score_baseline=Decimal(rng.randint(0, 9999)) / 10000,
        enrollment_date=date(2023, 1, 1) + timedelta(index * 37 % 700),
        **_random_categories(rng, MEMBERS),
    )
    return row if row["member_id"] == SKEWED_MEMBER_ID else _corrupt_row(rng, row)


def _generate_claim(rng, index):
    admission_date = date(2024, 1, 1) + timedelta(rng.randint(0, 500))
    admission_date = date(1970, 1, 1) if rng.random() < 0.005 else admission_date
    stay_days = rng.randint(-1, 12)
    ed_visits = rng.randint(0, 4)
    provider_index = int(rng.expovariate(0.1))
    row = claim(
        f"C{index}",
        SKEWED_MEMBER_ID if rng.random() < 0.2 else f"M{rng.randint(0, 420)}",
        service_date=admission_date,
        discharge_date=admission_date + timedelta(stay_days),
        provider_id=f"P{provider_index}",
        provider_name=f"Clinic {provider_index}",
        length_of_stay=stay_days,
        prior_ed_visits_6m=ed_visits,
        medication_adherence=Decimal(rng.randint(0, 1000)) / 1000,
        followup_within_7d=rng.randint(0, 1),
        allowed_amount=Decimal(rng.randint(700_000, 900_000)) / 100,
        paid_amount=Decimal(rng.randint(-20_000, 750_000)) / 100,
        readmitted_30d=int(rng.random() < 0.1 + 0.1 * ed_visits),
        **_random_categories(rng, CLAIMS),
    )
    row["provider_specialty"] = CATEGORIES["provider_specialty"][provider_index % 6]
    return _corrupt_row(rng, row)


def _generate_change_feed(rng):
    rows = []
    for feed_id in range(3000):
        payload = _generate_claim(rng, rng.randint(0, 4000))
        operation = rng.choice(["submit", "correct", "correct", "void", "VOID"])
        rows.append(
            make_change_record(
                feed_id,
                rng.randint(0, 5),
                operation,
                payload.pop("claim_id"),
                **payload,
            )
        )
    rows += [
        make_change_record(9000 + n, n, "correct", "C5", member_id=SKEWED_MEMBER_ID)
        for n in range(1500)
    ]
    return rows + rng.sample(rows, 200)


def _generate_csv_lines(rng, prefix, schema, rows):
    lines = make_file_lines(f"{prefix}_header_only.csv", [",".join(schema.names)])
    lines += make_file_lines(f"{prefix}_bad_header.csv", ['member_id,"age', "M1,44"])
    lines += make_file_lines(f"{prefix}_no_header.csv", ["", "M1,44"])[1:]
    for file_index, file_rows in enumerate([rows[:50], rows[50:150], rows[150:]]):
        header = rng.sample(
            [*schema.names, 'the "note"', "member_id"], len(schema) + file_index
        )
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, quoting=csv.QUOTE_ALL if file_index == 1 else csv.QUOTE_MINIMAL
        )
        writer.writerow(header)
        for row in file_rows:
            cells = [
                rng.choice(EDGE_CASE_CELLS) if rng.random() < 0.03 else row.get(n)
                for n in header
            ]
            writer.writerow(
                rng.choices([cells, cells[:3], cells + [1], []], [90, 4, 3, 3])[0]
            )
        csv_lines = buffer.getvalue().split("\r\n")
        lines += make_file_lines(
            f"{prefix}_{file_index}.csv", [*csv_lines, 'a"b', '"a"b,c', '"a']
        )
    return lines


def _generate_request_record(rng):
    record = features(
        age=rng.randint(18, 100),
        paid_amount=rng.randint(0, 900_000) / 100,
        prior_ed_visits_6m=rng.randint(0, 5),
        plan_type=rng.choice(CATEGORIES["plan_type"]),
    )
    if rng.random() < 0.2:
        edge_cases = [
            None,
            True,
            False,
            "1",
            " 0.5 ",
            "1e0",
            "",
            [1],
            {"a": 1},
            -1,
            18.5,
            1e3,
            "Gold",
        ]
        record[rng.choice([*FEATURES, "note"])] = rng.choice(edge_cases)
    return rng.choices([record, None, 7, json.dumps(record)], [97, 1, 1, 1])[0]


def _generate_requests(rng):
    rows = [
        make_request(
            request_id, _generate_request_record(rng), minute=rng.randint(-900, 3000)
        )
        for request_id in range(300)
    ]
    for request_id, size in enumerate([0, 1, 2, 2, 3, 5, 40], start=300):
        rows.append(
            make_batch_request(
                request_id,
                [_generate_request_record(rng) for _ in range(size)],
                minute=request_id,
            )
        )
    rows += [make_batch_request(size, [features()] * size) for size in (500, 501)]
    for request_id, body in enumerate(
        ["", "{", "[{}]", "{'age':4}", '{"records":7}', "{} {}"], 600
    ):
        rows.append(
            make_request(
                request_id,
                body,
                rng.choice(["/predict", "/predict/batch"]),
                minute=9000,
            )
        )
    rows.append(make_request(700, {"records": [features()]}, "/Predict/Batch"))
    return rows + rng.sample(rows, 30)


def _generate_model_terms(rng):
    terms = [(name, 2.0, 5.0, rng.uniform(-0.3, 0.4)) for name in NUMERIC_FEATURES[1:6]]
    terms += [
        ("intercept", 0.5, 2.0, -0.4),
        ("age", 55.0, 17.0, 0.3),
        ("unused", 0.0, 1.0, 9.0),
    ]
    terms += [
        ("paid_amount", 4000.0, 3000.0, 0.2),
        ("followup_within_7d", 0.5, 0.0, -0.6),
    ]
    terms += [
        (f"plan_type={plan}", 0.25, 0.5, rng.uniform(-1, 1))
        for plan in ["Gold", *EDGE_CASE_STRINGS]
    ]
    terms += [("admission_type=Urgent", 0.0, 1.0, 0.5), ("region=West", 0.0, 1.0, 3.0)]
    return [dict(zip(("term", "center", "spread", "weight"), term)) for term in terms]


def _generate_coverage_periods(rng, members):
    periods = []
    for coverage_id in range(900):
        start = date(2024, 1, 1) + timedelta(rng.randrange(700))
        end = (
            None if coverage_id % 9 == 1 else start + timedelta(rng.randrange(-20, 200))
        )
        member_id = (
            SKEWED_MEMBER_ID
            if coverage_id % 3 == 0
            else rng.choice(members)["member_id"]
        )
        period = {
            "member_id": member_id,
            "plan_type": "Gold",
            "cover_start": start,
            "cover_end": end,
        }
        periods.append({"coverage_id": coverage_id, **_corrupt_row(rng, period)})
    return periods + periods[:20]


def write_edge_case_tables(output_dir):
    rng = random.Random(11)
    members = [_generate_member(rng, index) for index in [*range(400), *range(20, 35)]]
    members += members[100:110]
    claims = [_generate_claim(rng, index) for index in [*range(3000), *range(60)]]
    # A third of all claims are duplicates of a single row.
    claims += claims[100:130] + [claim("C-copied", SKEWED_MEMBER_ID)] * 1600
    rng.shuffle(claims)
    tables = {
        "members": members,
        "claims": claims,
        "claim_feed": _generate_change_feed(rng),
        "member_files": _generate_csv_lines(rng, "members", MEMBERS, members),
        "claim_files": _generate_csv_lines(rng, "claims", CLAIMS, claims),
        "score_requests": _generate_requests(rng),
        "risk_model": _generate_model_terms(rng),
        "member_coverage": _generate_coverage_periods(random.Random(12), members),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            write_rows(
                f"{output_dir}/{name}.parquet/part-{part}.parquet", name, rows[part::3]
            )
    return str(output_dir)


def write_boundary_value_tables(output_dir):
    """Write tables containing all-null rows and values at the limits of their data types."""
    max_int = 2**31 - 1
    max_amount = Decimal("9999999999.99")
    members = [
        member("M1", age=max_int, chronic_conditions_count=-max_int),
        member("M2"),
        member("M3"),
    ]
    claims = [
        {
            **dict.fromkeys(CLAIMS.names),
            "member_id": "M3",
            "diagnosis_group": "Oncology",
        }
    ]
    for index in range(64):
        sign, service_date = (1, date.max) if index % 4 else (-1, date(1, 1, 3))
        counts = dict.fromkeys(["length_of_stay", "followup_within_7d"], sign * max_int)
        boundary_values = {
            "paid_amount": sign * max_amount,
            "service_date": service_date,
            "discharge_date": date.max,
        }
        label = [0, 1, max_int][index % 3]
        claims.append(
            claim(f"C{index}", "M2", readmitted_30d=label, **counts, **boundary_values)
        )
    return write_source(
        output_dir,
        members=[*members, dict.fromkeys(MEMBERS.names)],
        claims=[*claims, claim("C99", "M1"), dict.fromkeys(CLAIMS.names)],
        claim_feed=[
            make_change_record(2**63 - 1, 0, "", "C1", service_date=None),
            make_change_record(-1, 0, "void", None),
        ],
        member_files=make_file_lines("", [",", ",", '""']),
        claim_files=make_file_lines(
            "a", ["paid_amount", "9999999999.994", "9999999999.995", "9" * 19]
        ),
        score_requests=[
            make_request(1, features(paid_amount=1e308)),
            make_request(2, None, minute=-(10**8)),
        ],
        risk_model=[
            {"term": "paid_amount", "center": 0.0, "spread": 1e10, "weight": 1.0}
        ],
    )
