"""Evaluation metrics for binary classification.

Input rows must have an unrounded `probability` and a 0/1 `readmitted_30d` label.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from wardlens.functions.bands import age_band
from wardlens.functions.columns import literal, named_columns, record
from wardlens.functions.dates import month_label, month_start
from wardlens.functions.measures import share
from wardlens.operators.frames import union
from wardlens.operators.ranking import (
    RANGE_BUCKET,
    repartition_by_range_bucket,
    running_totals,
)
from wardlens.schema import LABEL

ALERT_THRESHOLD = 0.5
METRICS = ("roc_auc", "accuracy", "precision", "recall", "f1_score")

# Number of equal-width histogram bins. Scores in the same bin differ by less than 0.001.
_SCORE_BINS = 2048

_LABEL_COUNTS = {
    "positives": f"count_if({LABEL} = 1)",
    "negatives": f"count_if({LABEL} = 0)",
}
_TIED_PAIRS = "0.5D * positives * negatives"
_ROC_AUC = "try_divide(ordered_pairs, double(positives) * negatives)"
_PRECISION = share("true_positives", "true_positives + false_positives")
_RECALL = share("true_positives", "positives")
_F1_SCORE = share("2 * true_positives", "true_positives + false_positives + positives")


def classification_metrics(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix at `ALERT_THRESHOLD` and the `METRICS` for each group.

    ROC AUC is exact, counts ties as half, and is null if a class is absent. Concordant pairs are
    counted within score ranges and then across ranges, so a large group is spread over many tasks.
    """
    return _compute_metrics(
        repartition_by_range_bucket(
            scored_df.select(*group_cols, "probability", LABEL), "probability"
        ),
        group_cols,
    )


def _compute_metrics(partitioned_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute metrics for rows range-partitioned by score. Only aggregates are shuffled again."""
    partial_counts_df = _count_per_partition(
        partitioned_df, [RANGE_BUCKET, *group_cols]
    )
    sum_exprs = {
        name: f"sum({name})"
        for name in partial_counts_df.columns
        if name not in (RANGE_BUCKET, *group_cols)
    }
    tied_pairs_expr = "0.5D * sum(positives) * sum(negatives)"
    sum_exprs["ordered_pairs"] = (
        f"if({RANGE_BUCKET} % 2 = 0, sum(ordered_pairs), {tied_pairs_expr})"
    )
    bucket_counts_df = partial_counts_df.groupBy(RANGE_BUCKET, *group_cols).agg(
        *named_columns(**sum_exprs)
    )
    return _merge_ranges(bucket_counts_df, group_cols, RANGE_BUCKET).select(
        *group_cols,
        *named_columns(
            rows_used="positives + negatives",
            true_positives="true_positives",
            false_positives="false_positives",
            false_negatives="positives - true_positives",
            true_negatives="negatives - false_positives",
            roc_auc=_ROC_AUC,
            accuracy=share(
                "true_positives + negatives - false_positives", "positives + negatives"
            ),
            precision=_PRECISION,
            recall=_RECALL,
            f1_score=_F1_SCORE,
        ),
    )


def _count_per_partition(partitioned_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts and concordant pairs (`ordered_pairs`) by key in each partition.

    Each task loads its bounded partition into plain arrays, because grouping by score would need a
    hash table entry for nearly every row. The executors need only NumPy and Arrow.
    """
    count_cols = ("positives", "negatives", "true_positives", "false_positives")

    def factorize(values: pa.Array) -> np.ndarray:
        return values.dictionary_encode("encode").indices.to_numpy().astype(np.int64)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (non_empty_batches := list(filter(len, batches))):
            return
        table = pa.Table.from_batches(non_empty_batches)
        group_ids = np.zeros(len(table), np.int64)
        radix = len(table) + 1
        for key in keys:
            group_ids = factorize(
                pa.array(group_ids * radix + factorize(table[key].combine_chunks()))
            )
        scores = table["probability"].to_numpy()
        has_score = table["probability"].is_valid().to_numpy()
        ranks = np.where(has_score, np.unique(scores, return_inverse=True)[1] + 1, 0)
        tie_keys, tie_ids = np.unique(group_ids * radix + ranks, return_inverse=True)
        labels = table[LABEL].to_numpy()
        flagged = has_score & ~(scores < ALERT_THRESHOLD)
        masks = (
            labels == 1,
            labels == 0,
            flagged & (labels == 1),
            flagged & (labels == 0),
        )
        tie_counts = {
            name: np.bincount(tie_ids, mask) for name, mask in zip(count_cols, masks)
        }
        tie_group_ids = tie_keys // radix
        totals = {
            name: np.bincount(tie_group_ids, tie_counts[name]).astype(np.int64)
            for name in count_cols
        }
        group_offsets = np.cumsum(totals["negatives"]) - totals["negatives"]
        negatives_below = (
            np.cumsum(tie_counts["negatives"]) - tie_counts["negatives"] / 2
        )
        concordant_pairs = np.bincount(
            tie_group_ids,
            tie_counts["positives"] * (negatives_below - group_offsets[tie_group_ids]),
        )
        group_row_idx = np.zeros(len(concordant_pairs), np.int64)
        group_row_idx[group_ids] = np.arange(len(table))
        key_values = {key: table[key].take(group_row_idx) for key in keys}
        yield from pa.table(
            {**key_values, **totals, "ordered_pairs": concordant_pairs}
        ).to_batches()

    fields = [
        *partitioned_df.select(*keys).dtypes,
        *((name, "bigint") for name in count_cols),
    ]
    schema = ", ".join(map(" ".join, [*fields, ("ordered_pairs", "double")]))
    return partitioned_df.select(*keys, "probability", LABEL).mapInArrow(
        aggregate_partition, schema
    )


def _count_labels(scored_df: DataFrame, *keys: str, **derived_keys: str) -> DataFrame:
    return scored_df.groupBy(*keys, *named_columns(**derived_keys)).agg(
        *named_columns(**_LABEL_COUNTS)
    )


def _merge_ranges(
    ranges_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Aggregate the counts of disjoint score ranges by key.

    `ordered_pairs` counts concordant pairs, where the positive scores higher than the negative:
    those within each range, plus each range's positives times the negatives of all lower ranges.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    window_spec = f"{partition_clause} ORDER BY {order_col} ROWS UNBOUNDED PRECEDING"
    negatives_below = f"sum(negatives) OVER ({window_spec}) - negatives"
    count_cols = [name for name in ranges_df.columns if name not in (*keys, order_col)]
    sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in count_cols}
    sum_exprs["ordered_pairs"] = "sum(ordered_pairs + double(positives) * lower)"
    return (
        ranges_df.selectExpr("*", f"{negatives_below} AS lower")
        .groupBy(*keys)
        .agg(*named_columns(**sum_exprs))
    )


def approx_monthly_roc_auc(scored_df: DataFrame) -> DataFrame:
    """Approximate monthly ROC AUC from a histogram. Scores within 0.001 may count as tied."""
    histogram_df = _count_labels(
        scored_df.filter("service_date IS NOT NULL"),
        month=month_start("service_date"),
        score_bin=f"floor(probability * {_SCORE_BINS})",
    )
    histogram_df = histogram_df.selectExpr("*", f"{_TIED_PAIRS} AS ordered_pairs")
    return _merge_ranges(histogram_df, ["month"], "score_bin").selectExpr(
        f"{month_label('month')} AS service_month",
        "positives",
        "negatives",
        f"{_ROC_AUC} roc_auc",
    )


def quality_by_segment(scored_df: DataFrame) -> DataFrame:
    """Compute model performance metrics for each plan type, region, gender and age band."""
    dimensions = ("plan_type", "region", "gender", "age_band")
    segment_structs = ", ".join(
        record(dimension=literal(name), segment=name) for name in dimensions
    )
    banded_df = scored_df.withColumn("age_band", expr(age_band()))
    # All dimensions use the same score ordering, so unpivot only after the shuffle.
    partitioned_df = repartition_by_range_bucket(
        banded_df.select(*dimensions, "probability", LABEL),
        "probability",
        weight=len(dimensions),
    )
    unpivoted_df = partitioned_df.selectExpr(
        RANGE_BUCKET, f"inline(array({segment_structs}))", "probability", LABEL
    )
    return _compute_metrics(unpivoted_df, ["dimension", "segment"]).selectExpr(
        "dimension",
        "segment",
        "rows_used AS claim_rows",
        "(true_positives + false_negatives) / rows_used AS prevalence",
        "(true_positives + false_positives) / rows_used AS flagged_rate",
        "precision",
        "recall",
        "roc_auc",
    )


def threshold_sweep(scored_df: DataFrame) -> DataFrame:
    """Compute alert volume, precision and recall at each threshold from 1% to 99%.

    Each row is counted once, at the highest threshold it meets. The 101 counts are then summed
    cumulatively in descending threshold order.
    """
    # Flooring 100 * probability would put scores exactly on a threshold in the wrong bin.
    nearest_pct = "int(rint(probability * 100))"
    counts_df = _count_labels(
        scored_df,
        threshold_pct=f"{nearest_pct} - int(probability < {nearest_pct} / 100)",
    )
    thresholds_df = scored_df.sparkSession.range(0, 101, numPartitions=1).select(
        *named_columns(
            threshold_pct="int(id)", positives="0L", negatives="0L", listed="true"
        )
    )
    curve_df = union([counts_df, thresholds_df]).select(
        "threshold_pct",
        "listed",
        *named_columns(
            true_positives="sum(positives) OVER (ORDER BY threshold_pct DESC)",
            false_positives="sum(negatives) OVER (ORDER BY threshold_pct DESC)",
            positives="sum(positives) OVER ()",
            negatives="sum(negatives) OVER ()",
        ),
    )
    return curve_df.filter("listed AND threshold_pct BETWEEN 1 AND 99").select(
        "threshold_pct",
        *named_columns(
            flagged="true_positives + false_positives",
            true_positives="true_positives",
            precision=_PRECISION,
            recall=_RECALL,
            false_positive_rate=share("false_positives", "negatives"),
            f1_score=_F1_SCORE,
        ),
    )


def decile_lift(scored_df: DataFrame) -> DataFrame:
    """Compare predicted and observed readmissions per risk decile. Tied scores share a decile."""
    row_count = "positives + negatives"
    cumulative_df, totals = running_totals(
        _count_labels(scored_df, "probability"),
        [desc("probability")],
        at_or_above=row_count,
    )
    decile_expr = f"int(1 + 10 * (at_or_above - ({row_count})) DIV {max(totals['at_or_above'], 1)})"
    deciles_df = cumulative_df.groupBy(*named_columns(decile=decile_expr)).agg(
        *named_columns(
            claim_rows=f"sum({row_count})",
            readmissions="sum(positives)",
            mean_probability=f"sum(probability * ({row_count})) / sum({row_count})",
            observed_rate=f"sum(positives) / sum({row_count})",
        )
    )
    total_readmissions = "sum(readmissions) OVER ()"
    cumulative_readmissions = "sum(readmissions) OVER (ORDER BY decile)"
    return deciles_df.select(
        "*",
        *named_columns(
            lift=f"try_divide(observed_rate * sum(claim_rows) OVER (), {total_readmissions})",
            captured_share=f"try_divide({cumulative_readmissions}, {total_readmissions})",
        ),
    )
