"""Data quality checks for the manually maintained line lists and cumulative totals."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.functions import (
    age_band,
    days_between,
    is_unreadable_age,
    null_if_token,
    parse_dmy,
    plain_number,
    week_start,
)
from casetide.operators.columns import require_columns, union_tagged, with_evaluated
from casetide.operators.groups import look_up, top_n_per_key
from casetide.operators.names import apply_aliases
from casetide.operators.ordered import OrderedWindow, apply_ordered
from casetide.operators.records import last_report_of_day, with_date_text
from casetide.operators.series import date_window, cumulative_window, with_daily_change
from casetide.plans.inputs import Inputs
from casetide.presets import NOT_REPORTED
from casetide.sources.tables import read_table
from casetide.workspace import run_concurrently, resolve_output_dir, write_table

# Dataset -> (table, record ID column, date column).
LINE_LISTS = {
    "cases": ("case_reports", "case_id", "date_report"),
    "deaths": ("death_reports", "death_id", "date_death_report"),
}
# Dataset -> (table, cumulative total column).
CUMULATIVE_TABLES = {
    "recovered": ("recovered_totals", "cumulative_recovered"),
    "testing": ("testing_totals", "cumulative_testing"),
}


def age_band_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the band for each distinct raw age in the line lists, and whether strict mode rejects it."""
    ages = {
        dataset: read_table(spark, data_dir, table).select("age")
        for dataset, (table, *_) in LINE_LISTS.items()
    }
    age_counts = (
        union_tagged(ages, "dataset")
        .groupBy("dataset", "age")
        .agg(F.count("*").alias("n_rows"))
    )
    return age_counts.select(
        "dataset",
        F.col("age").alias("raw_age"),
        age_band("age").alias("band"),
        is_unreadable_age("age").alias("rejected"),
        "n_rows",
    )


def validate_line_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split both line lists into clean and quarantined rows, and return the reasons for quarantine.

    Valid rows are written unchanged to ``clean/<dataset>``. Invalid rows are written to
    ``quarantine/<dataset>`` with an added ``reasons`` column.
    """
    inputs = Inputs(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir, "validation")

    def validate_dataset(
        dataset: str, table: str, id_column: str, date_column: str
    ) -> DataFrame:
        df = read_table(spark, data_dir, table, as_stored=True)
        require_columns(
            df, [id_column, "province", "age", date_column, "received_at"], table
        )
        valid_df, invalid_df = _split_valid_invalid(df, date_column, inputs)
        _, quarantine_df = run_concurrently(
            spark,
            lambda: write_table(valid_df, f"{out_dir}/clean/{dataset}"),
            lambda: write_table(invalid_df, f"{out_dir}/quarantine/{dataset}"),
        )
        return quarantine_df.select(
            F.col(id_column).alias("record_id"), "received_at", "reasons"
        )

    tasks = [
        partial(validate_dataset, dataset, *config)
        for dataset, config in LINE_LISTS.items()
    ]
    return union_tagged(
        dict(zip(LINE_LISTS, run_concurrently(spark, *tasks))), "dataset"
    )


def validate_cumulative_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the reported totals that are invalid, superseded or lower than the previous total."""
    inputs = Inputs(spark, data_dir)
    issues = {
        dataset: _find_issues_in_totals(
            inputs.canonical(inputs.table(table)), total_column
        )
        for dataset, (table, total_column) in CUMULATIVE_TABLES.items()
    }
    return write_table(
        union_tagged(issues, "dataset"),
        f"{resolve_output_dir(spark, out_dir, 'validation')}/total_issues",
    )


def reconcile_counts_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each province's published daily recoveries with its latest cumulative total.

    The difference breaks down into the opening total, dropped decreases, and any change across
    missing totals.
    """

    def with_delta(df: DataFrame, window: OrderedWindow) -> DataFrame:
        df = window.with_previous(df, "before", F.col("cumsum"))
        return df.withColumn("step", F.col("cumsum") - F.col("before"))

    order_by = ["date", "row_id"]
    reports = (
        Inputs(spark, data_dir)
        .recovery_reports()
        .select("province", *order_by, "cumsum")
    )
    residual = (
        F.col("closing")
        - F.col("opening")
        - F.col("published")
        - F.col("dropped_falls")
    )
    return (
        apply_ordered(reports, ["province"], order_by, with_delta)
        .filter(F.col("cumsum").isNotNull())
        .groupBy("province")
        .agg(
            F.min_by("cumsum", F.struct(*order_by)).alias("opening"),
            F.sum(F.greatest("step", F.lit(0))).alias("published"),
            F.sum(F.least("step", F.lit(0))).alias("dropped_falls"),
            F.max_by("cumsum", F.struct(*order_by)).alias("closing"),
        )
        .withColumn("lost_at_missing", residual)
        .select(
            "province",
            "opening",
            "published",
            "dropped_falls",
            "lost_at_missing",
            "closing",
        )
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date gaps between each province's consecutive reported totals.

    ``placeholder_days`` counts the days in a gap that have only placeholder rows, such as ``NA``.
    """
    inputs = Inputs(spark, data_dir)
    reports = {
        dataset: inputs.cleaned(table).select(
            "province", "date", F.col(total_column).rlike("^[0-9]").alias("figure")
        )
        for dataset, (table, total_column) in CUMULATIVE_TABLES.items()
    }
    keys = ["dataset", "province"]
    daily_df = (
        union_tagged(reports, "dataset")
        .groupBy(*keys, "date")
        .agg(F.bool_or("figure").alias("reported"))
    )
    reported_df = daily_df.withColumn(
        "nth", F.count("*").over(cumulative_window(keys))
    ).filter("reported")
    prev_date, prev_row_number = (
        F.lag(name).over(date_window(keys)) for name in ("date", "nth")
    )
    gaps = reported_df.select(
        *keys,
        F.date_add(prev_date, 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (days_between(prev_date, "date") - 1).alias("days"),
        (F.col("nth") - prev_row_number - 1).alias("placeholder_days"),
    )
    return gaps.filter(F.col("days") > 0)


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the case reports missing a date, age, sex or region, by province and week received."""
    inputs = Inputs(spark, data_dir)
    missing_flags = {
        "no_date": parse_dmy("date_report").isNull(),
        "no_age": F.col("age").isNull() | ~F.col("age").rlike("[0-9]"),
        "no_sex": null_if_token("sex", ["", NOT_REPORTED]).isNull(),
        "no_region": null_if_token("health_region", ["", NOT_REPORTED]).isNull(),
    }
    is_complete = ~reduce(or_, map(F.col, missing_flags))
    return (
        inputs.canonical(inputs.table("case_reports").withColumns(missing_flags))
        .groupBy("province", week_start("received_at").alias("week_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("case_id").alias("n_cases"),
            *(F.count_if(flag).alias(flag) for flag in missing_flags),
            (F.count_if(is_complete) / F.count("*")).alias("complete_share"),
        )
    )


def stratified_case_sample(
    spark: SparkSession, data_dir: str, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Return an audit sample of up to ``sample_size`` cases per province and age band, with sampling weights.

    Cases are ranked by hash, so the sample is deterministic and duplicate rows do not increase a case's
    selection probability.
    """
    keys = ["province", "age"]
    reports = read_table(spark, data_dir, "case_reports").filter(
        F.col("province").isNotNull()
    )
    cases = reports.select(
        "province", age_band("age").alias("age"), "case_id"
    ).distinct()
    stratum_sizes = cases.groupBy(*keys).agg(F.count("*").alias("stratum_cases"))
    sample = top_n_per_key(
        cases,
        keys,
        [F.xxhash64(F.lit(seed), *keys, "case_id"), "case_id"],
        sample_size,
        "draw_no",
    )
    weight = F.col("stratum_cases") / F.least("stratum_cases", F.lit(sample_size))
    return sample.join(stratum_sizes, keys).select(
        *keys, "draw_no", "case_id", "stratum_cases", weight.alias("weight")
    )


def _split_valid_invalid(
    df: DataFrame, date_column: str, inputs: Inputs
) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and invalid, listing each invalid row's failed checks in ``reasons``."""
    census_names = inputs.census().select(
        F.col("province").alias("_name"), F.lit(True).alias("_listed")
    )
    canonical_df = apply_aliases(
        df.withColumn("_name", F.col("province")), "_name", inputs.aliases()
    )
    checked_df = with_evaluated(
        look_up(canonical_df, census_names, ["_name"]), "_date", parse_dmy(date_column)
    )
    province = F.col("province")
    raw_date = F.col(date_column)
    parsed_date = F.col("_date")
    checks = {
        "no_province": province.isNull(),
        "unknown_province": province.isNotNull() & F.col("_listed").isNull(),
        "no_date": raw_date.isNull(),
        "bad_date": raw_date.isNotNull() & parsed_date.isNull(),
        "future_date": parsed_date > F.col("received_at").cast("date"),
        "bad_age": is_unreadable_age("age"),
    }
    reasons = F.concat_ws(
        ",", *(F.when(condition, reason) for reason, condition in checks.items())
    )
    checked_df = with_evaluated(checked_df, "_faults", reasons)
    is_valid = F.col("_faults") == ""
    return (
        checked_df.filter(is_valid).select(*df.columns),
        checked_df.filter(~is_valid).select(
            *df.columns, F.split("_faults", ",").alias("reasons")
        ),
    )


def _find_issues_in_totals(reports: DataFrame, total_column: str) -> DataFrame:
    raw_total = F.col(total_column)
    validation_error = (
        F.when(F.col("province").isNull() | F.col("date").isNull(), "no_key")
        .when(raw_total.isNull() | (raw_total == "NA"), "missing")
        .when(raw_total.rlike(r"\A[0-9]{1,15}\*\z"), "flagged")
        .when(F.col("cumsum").isNull(), "not_a_number")
    )
    parsed_df = with_date_text(reports).withColumns(
        {"date": parse_dmy("date"), "cumsum": plain_number(raw_total)}
    )
    checked_df = with_evaluated(parsed_df, "flaw", validation_error)

    latest_per_day = last_report_of_day(
        checked_df.filter(F.col("flaw").isNull()), "row_id", "cumsum"
    )
    changes = with_daily_change(latest_per_day, ["province"]).select("row_id", "count")
    change = F.col("count")
    issue = F.coalesce(
        "flaw", F.when(change.isNull(), "superseded").when(change < 0, "decrease")
    )
    return (
        checked_df.join(changes, "row_id", "left")
        .select(
            "row_id", issue.alias("issue"), F.when(change < 0, -change).alias("fall")
        )
        .filter(F.col("issue").isNotNull())
    )
