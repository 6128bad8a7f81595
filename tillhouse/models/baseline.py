"""Separate product effects from month effects in an unbalanced panel of product revenue.

Expected revenue is a product factor times a month factor, fitted to match the actual revenue
totals of every product and every month. Given the month factors, each product's revenue is
allocated proportionally across its active months. That leaves one unknown per month, solved with
Newton's method in a few passes over the data; iterative proportional fitting can need thousands.

Each Newton step is solved by conjugate gradients, so the full month-by-month Jacobian is never
built. Its diagonal blocks serve as the preconditioner. Months are sorted by revenue, which keeps
the real trading months in one block regardless of how many outlier dates there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_number, month_parts
from tillhouse.marts.revenue import aggregate_sales
from tillhouse.runtime import create_local_dataframe, materialise

_BLOCK_MONTHS = 64
_MAX_ITERATIONS = 500
_CONVERGENCE_TOLERANCE = 1e-6
# Relative differences below this threshold are treated as floating-point error.
_EPSILON = 1e-13


def compute_product_month_baseline(sales: DataFrame) -> DataFrame:
    """Return actual revenue, expected revenue and their ratio per product and month."""
    period = month_number(F.col("order_date")).alias("period")
    monthly_sales = aggregate_sales(
        sales.dropna(subset=["order_date", "product_id"]), "product_id", period
    )
    month_entry = F.struct("period", F.col("total_revenue").alias("revenue"))
    total = F.sum("total_revenue").cast("double")
    products = materialise(
        monthly_sales.filter(F.col("total_revenue") > 0)
        .groupBy("product_id")
        .agg(F.collect_list(month_entry).alias("cells"), total.alias("total"))
    )
    # Years have four digits, so this DataFrame has at most 120,000 rows.
    factors = create_local_dataframe(
        sales.sparkSession, _fit_month_factors(products), "period int, factor double"
    )

    factor_sum = F.sum("factor").over(Window.partitionBy("product_id"))
    return (
        products.select("product_id", "total", F.inline("cells"))
        .join(F.broadcast(factors), "period")
        .withColumns(month_parts(F.col("period")))
        .withColumn("expected_revenue", F.col("total") * F.col("factor") / factor_sum)
        .select("product_id", "year", "month", "revenue", "expected_revenue")
        .withColumn("performance", F.col("revenue") / F.col("expected_revenue"))
    )


def _fit_month_factors(products: DataFrame) -> list[tuple[int, float]]:
    """Fit the month factors with Newton's method and return ``(period, factor)`` pairs."""
    revenue = F.sum("revenue").cast("double")
    monthly_totals = (
        products.select(F.inline("cells")).groupBy("period").agg(revenue).collect()
    )
    if not monthly_totals:
        return []
    periods, targets = map(
        np.array, zip(*sorted(monthly_totals, key=lambda row: (-row[1], row[0])))
    )

    factors = targets / targets.max()
    for _ in range(_MAX_ITERATIONS):
        step = _Spread(products, periods, factors).newton_step(targets)
        step_size = np.ptp(step)
        # Damp large steps to avoid overshooting.
        factors = factors * np.exp(
            step if step_size < 0.5 else step * np.log1p(step_size) / step_size
        )
        if step_size < _CONVERGENCE_TOLERANCE:
            return list(zip(periods.tolist(), factors.tolist(), strict=True))
    raise RuntimeError(f"the month factors did not settle in {_MAX_ITERATIONS} steps")


class _Spread:
    """Allocation of product revenue across months for a given set of month factors."""

    def __init__(self, products: DataFrame, periods: np.ndarray, factors: np.ndarray):
        self._products = products
        self._periods = periods
        self._factors = factors

    def newton_step(self, targets: np.ndarray) -> np.ndarray:
        """Solve for the log-factor update that matches the monthly targets to first order."""
        fitted, precondition = self._linearise()
        residual = targets - fitted * (targets.sum() / fitted.sum())
        step = np.zeros_like(fitted)
        direction = precondition(residual)
        error = initial_error = residual @ direction
        for _ in fitted:
            if (
                np.abs(residual / fitted).max() < _EPSILON
                or error <= _EPSILON * initial_error
            ):
                break
            jvp = self._response_to(direction)
            step_size = error / (direction @ jvp)
            step = step + step_size * direction
            residual = residual - step_size * jvp
            preconditioned = precondition(residual)
            error, previous_error = residual @ preconditioned, error
            direction = preconditioned + error / previous_error * direction
        return step

    def _linearise(self) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]:
        """Return the fitted revenue per month and a block-Jacobi preconditioner."""
        block_size = _BLOCK_MONTHS
        num_months = len(self._periods)
        num_blocks = -(-num_months // block_size)

        def accumulate(sums, product_idx, month_idx, shares, totals) -> None:
            np.add.at(sums[:, 0], month_idx, shares * totals[product_idx])
            for block in np.unique(month_idx // block_size):
                in_block = month_idx // block_size == block
                block_products, rows = np.unique(
                    product_idx[in_block], return_inverse=True
                )
                weights = np.zeros((len(block_products), block_size))
                weights[rows, month_idx[in_block] % block_size] = shares[in_block]
                sums[block * block_size :][:block_size, 1:] += weights.T @ (
                    weights * totals[block_products, None]
                )

        sums = self._sum_over_products(
            (num_blocks * block_size, 1 + block_size), accumulate
        )
        fitted = sums[:num_months, 0]
        scale = np.pad(1 / np.sqrt(fitted), (0, len(sums) - num_months)).reshape(
            num_blocks, block_size, 1
        )
        gram = (
            sums[:, 1:].reshape(num_blocks, block_size, block_size) * scale * scale.mT
        )
        eigenvalues, eigenvectors = np.linalg.eigh(np.eye(block_size) - gram)
        # Uniformly scaling a connected group of months has no effect; skip those zero eigenvalues.
        inverse_eigenvalues = (
            1 / np.where(eigenvalues > _EPSILON, eigenvalues, np.inf)[..., None]
        )

        def precondition(residual: np.ndarray) -> np.ndarray:
            padded = np.pad(residual, (0, len(sums) - num_months)).reshape(scale.shape)
            projected = eigenvectors.mT @ (padded * scale)
            return (scale * (eigenvectors @ (projected * inverse_eigenvalues))).ravel()[
                :num_months
            ]

        return fitted, precondition

    def _response_to(self, delta: np.ndarray) -> np.ndarray:
        """Return the Jacobian-vector product of fitted monthly revenue for a log-factor change."""

        def accumulate(sums, product_idx, month_idx, shares, totals) -> None:
            centred = (
                delta[month_idx]
                - np.bincount(product_idx, shares * delta[month_idx])[product_idx]
            )
            sums += np.bincount(
                month_idx, shares * totals[product_idx] * centred, len(sums)
            )

        return self._sum_over_products(delta.shape, accumulate)

    def _sum_over_products(
        self, shape: tuple[int, ...], accumulate: Callable[..., None]
    ) -> np.ndarray:
        """Aggregate all products into an array of the given shape in a single pass.

        ``accumulate`` receives the sums to update in place, the product index, month index and
        share of each product-month entry, and the revenue totals per product.
        """
        periods = self._periods
        factors = self._factors
        period_order = np.argsort(self._periods)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape)
            for batch in batches:
                product_idx = np.repeat(
                    np.arange(len(batch)), batch["period"].value_lengths()
                )
                sorted_idx = np.searchsorted(
                    periods, batch["period"].flatten(), sorter=period_order
                )
                month_idx = period_order[sorted_idx]
                shares = (
                    factors[month_idx]
                    / np.bincount(product_idx, factors[month_idx])[product_idx]
                )
                accumulate(
                    sums, product_idx, month_idx, shares, batch["total"].to_numpy()
                )
            yield pa.record_batch(
                {"index": np.flatnonzero(sums), "value": sums[sums != 0]}
            )

        product_periods = self._products.select("cells.period", "total")
        partial_sums = product_periods.mapInArrow(
            sum_partition, "index long, value double"
        )
        indices, values = partial_sums.groupBy("index").sum("value").toArrow().columns
        sums = np.zeros(shape)
        sums.flat[indices.to_numpy()] = values.to_numpy()
        return sums
