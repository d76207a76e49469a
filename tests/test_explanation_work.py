"""Computing score explanations shuffles each claim once."""

import pytest

from tests.support import claim, measured, member, write_source
from wardlens.plans import scoring


def test_means_and_explanations_reuse_one_shuffle(spark, tmp_path, without_broadcast):
    source = write_source(
        tmp_path,
        members=[member("M0", age=40), member("M1", age=60)],
        claims=[claim(f"C{i}", f"M{i % 2}") for i in range(1000)],
        risk_model=[{"term": "age", "center": 0.0, "spread": 1.0, "weight": 0.01}],
    )
    with measured(spark) as metrics:
        rows = scoring.explain_claim_scores(spark, source).collect()
    assert sorted(row.top_effects[0] for row in rows) == pytest.approx(
        [0] * 500 + [0.1] * 500
    )
    assert 1000 <= metrics["shuffled"] < 1100
