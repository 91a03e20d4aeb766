"""Logistic regression model of case fatality risk."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.functions import AGE_BANDS, SEXES, age_band, known_sex, parse_dmy
from casetide.period import Period
from casetide.presets import OUTBREAK_PERIOD
from casetide.sources.tables import read_table
from casetide.workspace import materialise, resolve_output_dir

# Deaths occur within about a month, so the outcomes of more recent cases are right-censored.
FOLLOW_UP_DAYS = 30
FEATURE_COLUMNS = ["band", "sex", "days_followed"]


def fatality_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = OUTBREAK_PERIOD,
    folds: int = 5,
) -> DataFrame:
    """Score each case's risk of death from its age band, sex and follow-up time.

    Cases whose id is divisible by ``folds`` are marked ``held_out`` and excluded from training, but
    still scored. There are only about a thousand feature combinations, so the logistic regression
    trains on aggregated rows weighted by count. The model is saved, then reloaded for scoring.
    """
    deaths = (
        read_table(spark, data_dir, "death_reports")
        .select("case_id", F.lit(True).alias("died"))
        .distinct()
    )
    cases = materialise(
        _build_case_features(read_table(spark, data_dir, "case_reports"), period)
        .join(deaths, "case_id", "left")
        .withColumns(
            {
                "died": F.col("died").isNotNull(),
                "held_out": F.col("case_id") % folds == 0,
            }
        )
    )
    outcome_counts = (
        cases.filter(~F.col("held_out"))
        .groupBy(*FEATURE_COLUMNS, F.col("died").cast("long").alias("died"))
        .count()
    )
    # Pseudo-counts of one survivor and one death with unknown features keep the fit defined for any input.
    pseudo_counts = spark.range(2).select(
        *(F.lit(0) for _ in FEATURE_COLUMNS), "id", F.lit(1)
    )
    # Sort this small dataset in a single partition so that the fit is exactly reproducible.
    training = (
        outcome_counts.union(pseudo_counts)
        .repartition(1)
        .sortWithinPartitions(*FEATURE_COLUMNS, "died", "count")
    )

    model_path = f"{resolve_output_dir(spark, out_dir, 'fatality')}/fatality_model"
    regression = LogisticRegression(
        labelCol="died", weightCol="count", regParam=1e-5, tol=1e-5
    )
    regression.fit(
        training.withColumn("features", _features())
    ).write().overwrite().save(model_path)
    scored = LogisticRegressionModel.load(model_path).transform(
        cases.withColumn("features", _features())
    )
    return scored.select(
        "case_id", "held_out", vector_to_array("probability")[1].alias("risk"), "died"
    )


def _build_case_features(reports: DataFrame, period: Period) -> DataFrame:
    """Return each case's latest known age band and sex (1-based codes, 0 if unknown) and follow-up days."""

    def encode_latest_known(categories: tuple[str, ...], value: Column) -> Column:
        code = F.array_position(F.lit(list(categories)), value)
        return F.zeroifnull(
            F.max(F.when(code > 0, F.struct("received_at", code.alias("code"))))["code"]
        )

    days_observed = F.datediff(F.lit(period.end), F.min(parse_dmy("date_report")))
    return reports.groupBy("case_id").agg(
        encode_latest_known(AGE_BANDS, age_band("age")).alias("band"),
        encode_latest_known(SEXES, known_sex("sex")).alias("sex"),
        F.greatest(F.least(days_observed, F.lit(FOLLOW_UP_DAYS)), F.lit(0)).alias(
            "days_followed"
        ),
    )


def _features() -> Column:
    one_hot_cols = [
        (F.col(name) == code).cast("double")
        for name, categories in (("band", AGE_BANDS), ("sex", SEXES))
        for code in range(1, len(categories) + 1)
    ]
    return array_to_vector(F.array(*one_hot_cols, F.exp(-F.col("days_followed") / 7)))
