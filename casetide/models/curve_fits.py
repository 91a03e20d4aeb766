"""Models fitted to each province's daily case curve.

Spark aggregates the reports into one short array per province. Iterative fits then run in NumPy
on batches of these arrays.
"""

from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.models.least_squares import minimise
from casetide.operators.curves import build_curves, densify_daily_counts
from casetide.operators.matrices import with_computed
from casetide.operators.series import with_days_since_first, with_running_total
from casetide.period import Period
from casetide.plans.inputs import Inputs
from casetide.presets import DELAY_WEIGHTS, OUTBREAK_PERIOD

# Parameter bounds for the logistic fit: capacity as a multiple of the cases to date, daily growth
# rate, and midpoint (inflection day) as a multiple of the period length.
CAPACITY_BOUNDS = (0.5, 10.0)
RATE_BOUNDS = (0.01, 1.0)
MIDPOINT_BOUNDS = (0.0, 2.0)


def growth_rate_fit(
    spark: SparkSession,
    data_dir: str,
    period: Period = OUTBREAK_PERIOD,
    min_cases: int = 10,
    days: int = 28,
) -> DataFrame:
    """Fit exponential growth over ``days`` days, starting when a province's total reaches ``min_cases``.

    The fit is a linear regression on ln(cases + 1). Provinces with too few remaining days are excluded.
    """
    totals = with_running_total(
        densify_daily_counts(Inputs(spark, data_dir).daily_cases(), period),
        ["province"],
    )
    regression_cols = F.log1p("count"), F.col("num_days")
    return (
        with_days_since_first(totals.filter(F.col("cumsum") >= min_cases), ["province"])
        .filter(F.col("num_days") < days)
        .groupBy("province")
        .agg(
            F.min("date").alias("start_date"),
            F.regr_slope(*regression_cols).alias("growth_rate"),
            F.regr_intercept(*regression_cols).alias("intercept"),
            F.when(F.min("count") < F.max("count"), F.regr_r2(*regression_cols)).alias(
                "r_squared"
            ),
        )
        .filter(period.day_of("start_date") + days <= period.days)
    )


def back_project_infections(
    spark: SparkSession,
    data_dir: str,
    period: Period = OUTBREAK_PERIOD,
    iterations: int = 10,
) -> DataFrame:
    """Estimate each province's daily infections by deconvolving the infection-to-report delay."""
    provinces = build_curves(Inputs(spark, data_dir).daily_cases(), period)
    fitted = with_computed(
        provinces,
        partial(deconvolve, iterations=iterations),
        "infections ARRAY<DOUBLE>",
        "curve",
    )
    exploded = fitted.select(
        "province", F.posexplode_outer("infections").alias("day", "infections")
    )
    return exploded.select(
        "province",
        period.date_of(F.col("day") - len(DELAY_WEIGHTS)).alias("date"),
        "infections",
    )


def trend_change_points(
    spark: SparkSession,
    data_dir: str,
    period: Period = OUTBREAK_PERIOD,
    min_days: int = 7,
    penalty: float = 5.0,
) -> DataFrame:
    """Segment each province's curve into piecewise-constant phases with minimum total cost.

    A phase costs ``penalty`` plus the sum of squared deviations of the square roots of its counts.
    The square root transform stabilises the variance across count levels.
    """
    provinces = build_curves(Inputs(spark, data_dir).daily_cases(), period)
    segment_fn = partial(cheapest_phases, min_days=min_days, penalty=penalty)
    fitted = with_computed(
        provinces, segment_fn, "starts ARRAY<INT>, cost DOUBLE", "curve"
    )
    return fitted.select(
        "province", F.transform("starts", period.date_of).alias("phase_starts"), "cost"
    )


def logistic_curve_fit(
    spark: SparkSession,
    data_dir: str,
    period: Period = OUTBREAK_PERIOD,
    min_cases: int = 50,
) -> DataFrame:
    """Fit a logistic curve (capacity, growth rate and midpoint) to each province's cumulative cases."""
    provinces = build_curves(Inputs(spark, data_dir).daily_cases(), period).filter(
        F.col("total") >= min_cases
    )
    fit_schema = "capacity DOUBLE, rate DOUBLE, midpoint DOUBLE, rmse DOUBLE"
    fitted = with_computed(provinces, fit_logistic, fit_schema, "curve")
    return fitted.withColumnRenamed("total", "cases").drop("curve")


def deconvolve(reports: np.ndarray, iterations: int) -> dict[str, np.ndarray]:
    """Run Richardson-Lucy deconvolution from a uniform estimate, over all days that can contribute to a report."""
    num_days = reports.shape[1]
    max_delay = len(DELAY_WEIGHTS)
    delay_matrix = sum(
        weight
        / sum(DELAY_WEIGHTS)
        * np.eye(num_days + max_delay - 1, num_days, delay - max_delay)
        for delay, weight in enumerate(DELAY_WEIGHTS, 1)
    )
    infections = np.ones((len(reports), len(delay_matrix)))
    for _ in range(iterations):
        expected = infections @ delay_matrix
        ratio = np.divide(
            reports, expected, out=np.zeros_like(reports), where=expected > 0
        )
        infections *= ratio @ delay_matrix.T / delay_matrix.sum(axis=1)
    return {"infections": infections}


def cheapest_phases(
    counts: np.ndarray, min_days: int, penalty: float
) -> dict[str, list | np.ndarray]:
    """Find each series' minimum-cost segmentation by dynamic programming (optimal partitioning)."""
    num_series, num_days = counts.shape
    prefix_sums = np.pad(np.sqrt(counts).cumsum(axis=1), ((0, 0), (1, 0)))
    # Costs omit the sum of squares, which is the same for every segmentation.
    min_cost = np.full((num_series, num_days + 1), np.inf)
    min_cost[:, 0] = 0
    last_start = np.zeros((num_series, num_days + 1), dtype=int)
    for end in range(min_days, num_days + 1):
        starts = np.arange(end - min_days + 1)
        costs = (
            min_cost[:, starts]
            - (prefix_sums[:, [end]] - prefix_sums[:, starts]) ** 2 / (end - starts)
            + penalty
        )
        min_cost[:, end], last_start[:, end] = costs.min(axis=1), costs.argmin(axis=1)

    def backtrack(backpointers: np.ndarray) -> list[int]:
        starts = [int(backpointers[num_days])]
        while starts[0]:
            starts.insert(0, int(backpointers[starts[0]]))
        return starts

    return {
        "starts": [backtrack(row) for row in last_start],
        "cost": min_cost[:, num_days] + counts.sum(axis=1),
    }


def fit_logistic(counts: np.ndarray, iterations: int = 20) -> dict[str, np.ndarray]:
    """Fit logistic curves by bounded least squares, initialised by a grid search over rate and midpoint.

    For a given rate and midpoint the optimal capacity has a closed form, so only those two are searched:
    the rate on a log scale and the midpoint as a multiple of the period length. Cumulative totals are
    scaled to a percentage of the final total.
    """
    scale = counts.sum(axis=1) / 100
    totals = counts.cumsum(axis=1) / scale[:, None]
    days = np.arange(totals.shape[1])
    lower, upper = zip(np.log(RATE_BOUNDS), MIDPOINT_BOUNDS)

    def fit_capacity(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each candidate's unit-capacity curve, optimal capacity and reduction in squared error."""
        unit_curves = 1 / (
            1 + np.exp(-np.exp(params[..., :1]) * (days - params[..., 1:] * len(days)))
        )
        dot_products = (totals[:, None] @ unit_curves.mT)[:, 0]
        squared_norms = (unit_curves**2).sum(axis=-1)
        capacities = np.clip(
            dot_products / squared_norms, *np.multiply(CAPACITY_BOUNDS, 100)
        )
        return (
            unit_curves,
            capacities,
            capacities * (2 * dot_products - capacities * squared_norms),
        )

    def compute_residuals(params: np.ndarray) -> np.ndarray:
        unit_curves, capacities, _ = fit_capacity(params)
        return capacities[..., None] * unit_curves - totals[:, None]

    grid = np.array(list(product(*map(np.linspace, lower, upper, (16, 71)))))
    best_params, residuals = minimise(
        compute_residuals,
        grid[fit_capacity(grid)[2].argmax(axis=1)],
        iterations,
        lower,
        upper,
    )
    return {
        "capacity": fit_capacity(best_params[:, None])[1][:, 0]
        / 100
        * counts.sum(axis=1),
        "rate": np.clip(np.exp(best_params[:, 0]), *RATE_BOUNDS),
        "midpoint": best_params[:, 1] * len(days),
        "rmse": np.sqrt((residuals**2).mean(axis=1)) * scale,
    }
