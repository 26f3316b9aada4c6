"""Pearson correlations. A constant column or too few rows yields null, never NaN or an error."""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from firstday.functions.expressions import aliased_columns, quoted, unpivot_expr
from firstday.operators.partials import Arrays, KeyedArrays, aggregate_arrays
from firstday.sources.reports import create_report_table

# Guard against catastrophic cancellation: if centering leaves less than this fraction of a sum of squares,
# the pair is recomputed directly from its complete rows.
_CANCELLATION_THRESHOLD = 1e-4

# Correlations are rounded to this many decimals before ranking, so that floating-point noise cannot break a tie.
_RANKING_DECIMALS = 13


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], *, pairwise: bool = True
) -> DataFrame:
    """Compute `(col_a, col_b, n_rows, r)` for every ordered column pair in one pass, without shuffling the rows.

    With `pairwise`, each pair uses the rows where both columns are non-null. Otherwise every pair uses
    all rows, and any column containing a null gets null correlations.
    """
    counts, r = np.zeros((len(columns),) * 2), np.full((len(columns),) * 2, np.nan)
    numeric_df = df.selectExpr(*(f"CAST({quoted(name)} AS DOUBLE)" for name in columns))
    if columns and (
        moments := aggregate_arrays(numeric_df, _compute_batch_moments, _merge_moments)
    ):
        n_rows, counts, _, sxx, sxy = moments[0]
        is_defined = (sxx > 0) & (sxx.T > 0) & (pairwise | (counts == n_rows))
        np.divide((sxy + sxy.T) / 2, np.sqrt(sxx * sxx.T), out=r, where=is_defined)
        np.fill_diagonal(r, np.sign(r.diagonal()))
    values = [
        None if np.isnan(value) else value for value in r.clip(-1, 1).ravel().tolist()
    ]
    records = (
        (*pair, int(n), value)
        for pair, n, value in zip(product(columns, columns), counts.ravel(), values)
    )
    return create_report_table(
        df.sparkSession, records, "col_a string, col_b string, n_rows bigint, r double"
    )


def _compute_batch_moments(batch: pa.RecordBatch) -> KeyedArrays:
    """Compute the pairwise moments of one batch.

    Entry [a, b] of each matrix covers the rows where both a and b are non-null: their count, the mean of a,
    and the centered sums of squares (`sxx`) and cross-products (`sxy`).
    """
    if not batch.num_rows:
        return
    values = np.stack(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    not_null = ~np.isnan(values)
    medians = np.nan_to_num(
        np.take_along_axis(
            np.sort(values), not_null.sum(axis=1, keepdims=True) // 2, axis=1
        )
    )
    shifted = np.where(not_null, values - medians, 0.0)
    weights = not_null.astype(np.float64)
    counts = weights @ weights.T
    sums = shifted @ weights.T
    raw_sxx = shifted**2 @ weights.T
    offsets = sums / np.maximum(counts, 1)
    means = medians + offsets
    sxx = raw_sxx - sums * offsets
    sxy = shifted @ shifted.T - sums * offsets.T
    for a, b in np.argwhere(sxx < _CANCELLATION_THRESHOLD * raw_sxx):
        pair = values[[a, b]].compress(not_null[a] & not_null[b], axis=1)
        shifted_pair = pair - pair[:, :1]
        centered_a, centered_b = shifted_pair - shifted_pair.mean(axis=1, keepdims=True)
        means[a, b], sxx[a, b] = (
            pair[0, 0] + shifted_pair[0].mean(),
            centered_a @ centered_a,
        )
        sxy[a, b] = sxy[b, a] = centered_a @ centered_b
    yield 0, (np.array(batch.num_rows), counts, means, sxx, sxy)


def _merge_moments(left: Arrays, right: Arrays) -> Arrays:
    """Merge moments using Chan, Golub and LeVeque (1983), which keeps a constant column's variance at exactly 0."""
    n_rows, counts, _, sxx, sxy = (a + b for a, b in zip(left, right))
    (_, left_counts, left_means, *_), (_, right_counts, right_means, *_) = left, right
    right_fraction = right_counts / np.maximum(counts, 1)
    delta = right_means - left_means
    means = np.where(left_counts == 0, right_means, left_means + delta * right_fraction)
    weight = left_counts * right_fraction
    return (
        n_rows,
        counts,
        means,
        sxx + weight * delta * delta,
        sxy + weight * delta * delta.T,
    )


def get_top_correlated(
    df: DataFrame, columns: Sequence[str], target_col: str, k: int
) -> DataFrame:
    """Return the k columns with the highest signed correlation to the target, using pairwise-complete rows."""
    pairs_df = df.selectExpr(
        f"CAST({quoted(target_col)} AS DOUBLE) AS y", unpivot_expr(columns)
    ).dropna()
    r_expr = (
        "try_divide(regr_sxy(y, value), sqrt(regr_sxx(y, value) * regr_syy(y, value)))"
    )
    guarded_r_expr = f"IF(min(value) < max(value) AND min(y) < max(y), round({r_expr}, {_RANKING_DECIMALS}), NULL)"
    correlations_df = (
        pairs_df.groupBy("column_name")
        .agg(*aliased_columns({"r": guarded_r_expr}))
        .dropna()
    )
    top_k = correlations_df.orderBy(["r", "column_name"], ascending=[False, True]).take(
        k
    )
    ranked = [(name, rank_no, r) for rank_no, (name, r) in enumerate(top_k, 1)]
    return create_report_table(
        df.sparkSession, ranked, "column_name string, rank_no int, r double"
    )
