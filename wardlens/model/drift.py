"""Feature drift between the training data and scoring requests."""

from functools import partial

from pyspark.sql import DataFrame

from wardlens.functions.columns import literal, sql_literals, named_columns, record
from wardlens.operators.frames import union
from wardlens.operators.ranking import running_totals
from wardlens.schema import FEATURES, NUMERIC_FEATURES
from wardlens.session import run_concurrently
from wardlens.sources.workspace import checkpoint

BINS = 10

# Lower bound on bin proportions, so that an empty bin doesn't make the PSI infinite.
MIN_SHARE = 0.0001

_VALUE_COLUMNS = ("feature_no", "number", "category")


def population_stability(
    baseline: DataFrame, current: DataFrame, period_col: str
) -> DataFrame:
    """Compute the population stability index (PSI) of each feature per value of `period_col`.

    Numeric features are binned at the baseline's exact deciles; each category is its own bin. PSI
    sums (c - b) * ln(c / b) over bins, where c and b are the period and baseline proportions.
    """
    (baseline_counts_df, baseline_size, bin_index_expr), current_counts_df = (
        run_concurrently(
            baseline.sparkSession,
            [
                partial(_fit_bins, baseline),
                partial(checkpoint, _count_values(current, period_col)),
            ],
        )
    )
    bin_key = named_columns(bin=f"coalesce(category, string({bin_index_expr}))")
    expected_df = baseline_counts_df.groupBy("feature_no", *bin_key).agg(
        *named_columns(known="sum(count)")
    )
    actual_df = current_counts_df.groupBy(period_col, "feature_no", *bin_key).agg(
        *named_columns(count="sum(count)")
    )

    min_share = literal(MIN_SHARE)
    baseline_bin_count = "max(known) OVER (PARTITION BY feature_no, bin)"
    period_total = f"sum(count) OVER (PARTITION BY feature_no, {period_col})"
    shares_df = union([expected_df, actual_df]).selectExpr(
        "*",
        f"greatest(try_divide({baseline_bin_count}, {baseline_size}), {min_share}) AS b",
        f"greatest(count / {period_total}, {min_share}) AS c",
    )
    # Start from the PSI of a period with all bins empty, then correct the term of each observed bin.
    # This avoids a cross join between periods and baseline bins.
    empty_bin_term = f"({min_share} - b) * ln({min_share} / b)"
    empty_psi_df = (
        expected_df.selectExpr(
            "feature_no",
            f"greatest(try_divide(known, {baseline_size}), {min_share}) AS b",
        )
        .groupBy("feature_no")
        .agg(*named_columns(all_empty=f"sum({empty_bin_term})"))
    )
    return (
        shares_df.filter("count IS NOT NULL")
        .groupBy(period_col, "feature_no")
        .agg(
            *named_columns(
                records="sum(count)",
                correction=f"sum((c - b) * ln(c / b) - {empty_bin_term})",
            )
        )
        .join(empty_psi_df, "feature_no", "left")
        .select(
            period_col,
            *named_columns(
                feature=f"array({sql_literals(FEATURES)})[feature_no]",
                records="records",
                psi="all_empty + correction",
            ),
        )
    )


def _count_values(df: DataFrame, *keys: str) -> DataFrame:
    """Unpivot the features and count rows by `keys`, `feature_no` and `number` or `category`."""
    feature_structs = ", ".join(
        record(
            feature_no=str(feature_no),
            number=f"double({name if name in NUMERIC_FEATURES else 'NULL'})",
            category=f"string({'NULL' if name in NUMERIC_FEATURES else name})",
        )
        for feature_no, name in enumerate(FEATURES)
    )
    return (
        df.selectExpr(*keys, f"inline(array({feature_structs}))")
        .groupBy(*keys, *_VALUE_COLUMNS)
        .count()
    )


def _fit_bins(baseline: DataFrame) -> tuple[DataFrame, int, str]:
    """Return the baseline's value counts, its row count, and a bin index expression for `number`."""
    cumulative_df, totals = running_totals(
        _count_values(baseline), _VALUE_COLUMNS, reach="count"
    )
    num_rows = totals["reach"] // len(FEATURES)
    quantile_ranks = [-(-i * num_rows // BINS) for i in range(1, BINS)]
    # Every feature has `num_rows` values, so per-feature ranks follow from the global running total.
    max_rank = f"reach - feature_no * {num_rows}L"
    num_cuts_expr = " + ".join(
        f"int({rank} BETWEEN {max_rank} - count + 1 AND {max_rank})"
        for rank in quantile_ranks
    )
    cut_points = (
        cumulative_df.selectExpr("feature_no", "number", f"{num_cuts_expr} AS cuts")
        .filter("number IS NOT NULL AND cuts > 0")
        .collect()
    )
    when_clauses = []
    for feature_no in range(len(NUMERIC_FEATURES)):
        feature_cuts = (cut for cut in cut_points if cut.feature_no == feature_no)
        bin_terms = [
            f"if(number > {literal(cut.number)}, {cut.cuts}, 0)" for cut in feature_cuts
        ]
        when_clauses.append(f"WHEN {feature_no} THEN {' + '.join(['0', *bin_terms])}")
    return cumulative_df, num_rows, f"CASE feature_no {' '.join(when_clauses)} END"
