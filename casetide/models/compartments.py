"""A susceptible-infectious-recovered-dead (SIRD) model per province, with time-varying rates."""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.models.least_squares import minimise
from casetide.operators.curves import build_curves
from casetide.operators.groups import spread
from casetide.operators.matrices import with_computed
from casetide.operators.population import with_population
from casetide.period import DAYS_PER_WEEK, Period
from casetide.plans.inputs import Inputs
from casetide.presets import OUTBREAK_PERIOD
from casetide.workspace import materialise

# Initial daily transmission, recovery and death rates. Every fit is also weakly regularised towards
# them, so that a rate the data does not constrain stays plausible.
PRIOR_RATES = (0.12, 0.07, 0.005)
PRIOR_WEIGHT = 0.2
# Penalty weights on the change in each rate between consecutive phases.
SMOOTHNESS_WEIGHTS = (0.3, 1.5, 1.5)

# Indices of the three rates and their corresponding flows in every array below.
INFECTION, RECOVERY, DEATH = FLOWS = range(3)

_FIT_SCHEMA = (
    "rates ARRAY<DOUBLE>, infectious ARRAY<DOUBLE>, fitted ARRAY<DOUBLE>, misfit DOUBLE"
)


def compartment_model_fit(
    spark: SparkSession,
    data_dir: str,
    period: Period = OUTBREAK_PERIOD,
    phase_weeks: int = 2,
) -> DataFrame:
    """Fit daily transmission, recovery and death rates for each phase of each province's outbreak.

    The rates are fitted jointly to weekly cases, weekly deaths and cumulative recoveries. Each row
    holds one phase's rates, the modelled ``infectious`` count at its start, and its reported and
    fitted cases and deaths. ``misfit`` is the RMSE between the square roots of the fitted and
    reported values; random noise alone gives about 0.5.

    Every province with a case or death in the period is included; with sparse data, its rates stay near
    the priors. A province with no census population is not fitted and has ``status`` ``no_population``.
    """
    phase_days = phase_weeks * DAYS_PER_WEEK
    if period.days % phase_days:
        raise ValueError(
            f"a period of {period.days} days does not divide into phases of {phase_days}"
        )
    phases = period.days // phase_days

    inputs = Inputs(spark, data_dir)
    provinces = _build_observations(inputs, period).withColumn(
        "residents", F.array("population")
    )
    provinces = materialise(provinces)
    has_population = F.zeroifnull("population") > 0
    fit_fn = partial(fit_rates, phases=phases)
    fits = with_computed(
        spread(provinces.filter(has_population)),
        fit_fn,
        _FIT_SCHEMA,
        "cases",
        "deaths",
        "recovered",
        "residents",
    )
    fits = fits.unionByName(provinces.filter(~has_population), allowMissingColumns=True)

    phase = F.col("phase")

    def get_phase_value(array_col: str, flow: int = 0) -> Column:
        return F.get(array_col, flow * phases + phase)

    def sum_over_phase(weekly_col: str) -> Column:
        return sum(
            F.get(weekly_col, phase * phase_weeks + week) for week in range(phase_weeks)
        )

    transmission, recovery, death = (get_phase_value("rates", flow) for flow in FLOWS)
    return fits.withColumn("phase", F.explode(F.lit(list(range(phases))))).select(
        "province",
        period.date_of(phase * phase_days).alias("phase_start"),
        transmission.alias("transmission_rate"),
        recovery.alias("recovery_rate"),
        death.alias("death_rate"),
        (transmission / (recovery + death)).alias("reproduction_number"),
        get_phase_value("infectious").alias("infectious"),
        sum_over_phase("cases").alias("cases"),
        get_phase_value("fitted", INFECTION).alias("fitted_cases"),
        sum_over_phase("deaths").alias("deaths"),
        get_phase_value("fitted", DEATH).alias("fitted_deaths"),
        get_phase_value("fitted", RECOVERY).alias("fitted_recoveries"),
        "misfit",
        F.when(has_population, "fitted").otherwise("no_population").alias("status"),
    )


def simulate_daily_flows(
    log_params: np.ndarray, residents: np.ndarray, days: int
) -> np.ndarray:
    """Simulate daily new cases, recoveries and deaths, returning an array of shape (3, days, ...).

    The last axis of ``log_params`` holds the per-phase values of each of the three rates, followed
    by the initial infectious count.
    """
    *rates, infectious = np.exp(np.moveaxis(log_params, -1, 0))
    phases = len(rates) // 3
    susceptible_fraction = np.ones_like(infectious)
    flows = np.empty((3, days, *infectious.shape))
    for day in range(days):
        transmission, recovery, death = rates[day * phases // days :: phases]
        new_infections = (
            np.minimum(transmission * infectious, residents) * susceptible_fraction
        )
        outflow_base = infectious / np.maximum(recovery + death, 1)
        flows[:, day] = new_infections, recovery * outflow_base, death * outflow_base
        susceptible_fraction = susceptible_fraction - new_infections / residents
        infectious = np.maximum(
            infectious + new_infections - (recovery + death) * outflow_base, 0
        )
    return flows


def fit_rates(
    cases: np.ndarray,
    deaths: np.ndarray,
    recovered: np.ndarray,
    residents: np.ndarray,
    phases: int,
    iterations: int = 25,
) -> dict[str, np.ndarray]:
    """Fit the rates to weekly cases, weekly deaths and mid-week cumulative recoveries (NaN if unknown)."""
    num_series, num_weeks = cases.shape
    observed = np.sqrt(np.hstack([cases, deaths, recovered]))[:, None]
    prior_params = np.log([*np.repeat(PRIOR_RATES, phases), 1.0])

    def compute_residuals(params: np.ndarray) -> np.ndarray:
        flows = simulate_daily_flows(params, residents, num_weeks * DAYS_PER_WEEK)
        weekly_flows = flows.reshape(
            3, num_weeks, DAYS_PER_WEEK, *params.shape[:2]
        ).sum(axis=2)
        mid_week_totals = flows[RECOVERY].cumsum(axis=0)[
            DAYS_PER_WEEK // 2 :: DAYS_PER_WEEK
        ]
        predicted = np.concatenate(
            [weekly_flows[INFECTION], weekly_flows[DEATH], mid_week_totals]
        )
        data_residuals = np.nan_to_num(
            np.sqrt(np.moveaxis(predicted, 0, -1)) - observed
        )
        smoothness_penalty = (
            np.diff(params[..., :-1].reshape(*params.shape[:2], 3, phases))
            * np.array(SMOOTHNESS_WEIGHTS)[:, None]
        )
        return np.concatenate(
            [
                data_residuals,
                smoothness_penalty.reshape(*params.shape[:2], -1),
                PRIOR_WEIGHT * (params - prior_params),
            ],
            axis=-1,
        )

    best_params, residuals = minimise(
        compute_residuals, np.tile(prior_params, (num_series, 1)), iterations
    )
    phase_flows = (
        simulate_daily_flows(best_params, residents[:, 0], num_weeks * DAYS_PER_WEEK)
        .reshape(3, phases, -1, num_series)
        .sum(axis=2)
    )
    net_inflow = phase_flows[INFECTION] - phase_flows[RECOVERY] - phase_flows[DEATH]
    return {
        "rates": np.exp(best_params[:, :-1]),
        "infectious": np.maximum(
            np.exp(best_params[:, -1]) + net_inflow.cumsum(axis=0) - net_inflow, 0
        ).T,
        "fitted": phase_flows.reshape(-1, num_series).T,
        "misfit": np.sqrt(
            (residuals[:, : 3 * num_weeks] ** 2).sum(axis=1)
            / np.isfinite(observed).sum(axis=(1, 2))
        ),
    }


def _build_observations(inputs: Inputs, period: Period) -> DataFrame:
    """Return each province's population and weekly ``cases``, ``deaths`` and cumulative ``recovered``."""
    num_weeks = period.days // DAYS_PER_WEEK
    cases = build_curves(
        inputs.daily_cases(), period, step_days=DAYS_PER_WEEK
    ).withColumnRenamed("curve", "cases")
    deaths = build_curves(
        inputs.daily_deaths(), period, step_days=DAYS_PER_WEEK
    ).select("province", F.col("curve").alias("deaths"))
    # The weekly median approximates the mid-week value and is robust to a mistyped total.
    recovered = (
        inputs.daily_recovered()
        .filter(period.contains())
        .groupBy(
            "province", (period.day_of() / DAYS_PER_WEEK).cast("int").alias("week")
        )
        .agg(F.median("cumsum").alias("median"))
        .groupBy("province")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week", "median"))).alias(
                "medians"
            )
        )
    )
    joined = cases.join(deaths, "province", "full").join(recovered, "province", "left")
    return with_population(joined, inputs.census(), "province").withColumns(
        {
            **{
                name: F.coalesce(name, F.array_repeat(F.lit(0), num_weeks))
                for name in ("cases", "deaths")
            },
            "recovered": F.transform(
                F.lit(list(range(num_weeks))),
                lambda week: F.try_element_at("medians", week),
            ),
        }
    )
