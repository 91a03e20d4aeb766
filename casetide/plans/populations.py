"""Population tables extracted from stored web pages."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.functions import cell_at, grouped_number, strip_footnotes
from casetide.operators.ordered import OrderedWindow, apply_ordered
from casetide.operators.population import add_supplements, subtract_territories
from casetide.plans.inputs import Inputs
from casetide.presets import (
    COUNTRY_COLUMNS,
    COUNTRY_TABLE_SELECTOR,
    PROVINCE_COLUMNS,
    PROVINCE_TABLE_SELECTOR,
)
from casetide.sources.html_tables import (
    get_latest_pages_with_table,
    explode_table_rows,
    with_parsed_table,
)
from casetide.sources.tables import read_table
from casetide.workspace import materialise, resolve_output_dir, write_audit_table

RECENCY_ORDER = ["fetched_at", "page_id"]


def population_table_selector() -> list[Column]:
    """Return the HTML attribute and value that identify the population table for a page's topic."""
    return [
        F.when(F.col("topic") == "country", country_part).otherwise(province_part)
        for country_part, province_part in zip(
            COUNTRY_TABLE_SELECTOR, PROVINCE_TABLE_SELECTOR
        )
    ]


def get_latest_pages(pages: DataFrame, topic: str, per: str) -> DataFrame:
    """Return a topic's latest valid page for each value of the ``per`` column, with its parsed ``table``."""
    return get_latest_pages_with_table(
        pages.filter(F.col("topic") == topic),
        *population_table_selector(),
        per,
        RECENCY_ORDER,
    )


def extract_populations(
    pages: DataFrame, col_positions: Mapping[str, int], *id_cols: str
) -> DataFrame:
    """Extract the name and ``population`` from each table row at the given column positions."""
    cell_cols = [
        cell_at("cells", position).alias(name)
        for name, position in col_positions.items()
    ]
    table_rows = explode_table_rows(pages, *id_cols).select(
        *id_cols, "row_no", *cell_cols
    )
    return table_rows.withColumn("population", grouped_number("population"))


def listed_countries(pages: DataFrame) -> DataFrame:
    """Return the countries on the latest valid country page, with footnote markers removed."""
    populations = extract_populations(
        get_latest_pages(pages, "country", per="topic"), COUNTRY_COLUMNS
    )
    return populations.select(strip_footnotes("country").alias("country"), "population")


def build_country_populations(pages: DataFrame, supplements: DataFrame) -> DataFrame:
    """Combine the listed countries with ``supplements`` and subtract territory populations from their parents."""
    return subtract_territories(
        add_supplements(listed_countries(pages), supplements), supplements, "country"
    )


def build_province_populations(pages: DataFrame) -> DataFrame:
    """Extract province populations from the latest valid snapshot of each URL."""
    return extract_populations(
        get_latest_pages(pages, "province", per="url"), PROVINCE_COLUMNS, "url"
    )


def html_table_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the body rows of the population table from every stored page.

    Pages whose row or column spans are too large to expand yield no rows and are recorded in ``failed/pages``.
    """
    pages = materialise(
        with_parsed_table(
            read_table(spark, data_dir, "population_pages"),
            *population_table_selector(),
        )
    )
    oversized_pages = pages.filter(F.col("table").isNull()).drop("table")
    write_audit_table(
        oversized_pages,
        f"{resolve_output_dir(spark, out_dir, 'pages')}/failed/pages",
        "tables are too large to lay out",
    )
    return explode_table_rows(pages, "page_id")


def country_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country populations, with ships and territories added as rows and subtracted from their parents."""
    pages = read_table(spark, data_dir, "population_pages")
    return build_country_populations(
        pages, read_table(spark, data_dir, "population_extras")
    )


def province_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return province populations from the latest valid snapshot of each URL, without normalising names."""
    return build_province_populations(read_table(spark, data_dir, "population_pages"))


def population_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each province's census and scraped populations, since both are used to compute rates.

    ``listings`` above 1 means the province's rows are duplicated in the published datasets; 0 means they
    have no rates there. ``listed`` is the highest scraped population and ``ratio`` is ``listed / census``.
    """
    scraped = province_population(spark, data_dir).filter(F.col("province").isNotNull())
    listing_stats = scraped.groupBy("province").agg(
        F.count("*").alias("listings"), F.max("population").alias("listed")
    )
    census = Inputs(spark, data_dir).census().withColumnRenamed("population", "census")
    joined = census.join(listing_stats, "province", "full").fillna(0, ["listings"])
    return joined.withColumn("ratio", F.try_divide("listed", "census"))


def population_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the province populations added, removed or changed between consecutive snapshots of each URL.

    Every such change affects published rates. If a name is duplicated on a page, its first row is used.
    """

    def with_previous_page_id(snapshots: DataFrame, window: OrderedWindow) -> DataFrame:
        return window.with_previous(snapshots, "earlier_id", F.col("page_id"))

    pages = read_table(spark, data_dir, "population_pages").filter(
        F.col("topic") == "province"
    )
    has_population_col = cell_at(
        F.get("table", 0), PROVINCE_COLUMNS["population"]
    ).isNotNull()
    pages = materialise(
        with_parsed_table(pages, *population_table_selector()).filter(
            has_population_col
        )
    )
    populations = (
        extract_populations(pages, PROVINCE_COLUMNS, "page_id")
        .groupBy(F.col("page_id").alias("listed_in"), "province")
        .agg(
            F.struct(F.min_by("population", "row_no").alias("population")).alias(
                "entry"
            )
        )
    )
    snapshot_pairs = (
        apply_ordered(
            pages.select("url", *RECENCY_ORDER),
            ["url"],
            RECENCY_ORDER,
            with_previous_page_id,
        )
        .filter(F.col("earlier_id").isNotNull())
        .select(
            "url",
            "page_id",
            F.explode(F.array("earlier_id", "page_id")).alias("listed_in"),
        )
    )
    is_new_snapshot = F.col("listed_in") == F.col("page_id")
    old, new = F.col("old"), F.col("new")
    return (
        snapshot_pairs.join(populations, "listed_in")
        .groupBy("url", "page_id", "province")
        .agg(
            F.max(F.when(~is_new_snapshot, F.col("entry"))).alias("old"),
            F.max(F.when(is_new_snapshot, F.col("entry"))).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "url",
            "page_id",
            "province",
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change"),
            old["population"].alias("old_population"),
            new["population"].alias("new_population"),
        )
    )
