"""Runnable jobs: each takes a SparkSession and a folder holding the input tables.

The folder holds ``landing_files`` (the landing-folder listing) and
``retail_sales_raw`` (every delivered line as text) as Parquet.  Each job
chooses the extract files, stages their lines and builds what it reports, as
one lazy plan; jobs that must fail on bad input (no extract file, a chosen
file missing columns, no order date, conflicting loyalty programs) check that
first.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import baskets, cleaned, customers, dimensions, estimates, facts, forecast, kpis, lineage, overlap, quality, staging, wide
from tillhouse.sources import extract, landing


@dataclass
class Load:
    """The inputs of one load: listing, chosen files and their lines."""

    listing: DataFrame
    files: DataFrame
    rows: DataFrame
    extract_path: str

    @cached_property
    def cleaned(self) -> DataFrame:
        """The lines cleaned, read from the table that all jobs over this input share."""
        return cleaned.cleaned_lines(self.rows, cleaned.input_key(self.rows.sparkSession, self.extract_path, self.files))

    @property
    def staged(self) -> DataFrame:
        return staging.staged_lines(self.cleaned)

    @property
    def rejects(self) -> DataFrame:
        return staging.rejected_lines(self.cleaned)


def open_load(spark: SparkSession, folder: str, check_columns: bool = True) -> Load:
    listing = extract.read_listing(spark, folder)
    files = landing.select_extract_files(listing)
    n = landing.require_extract_files(files)
    if check_columns:
        landing.require_columns(listing)
    rows = extract.rows_of_files(extract.read_raw(spark, folder), files, n)
    return Load(listing, files, rows, extract.extract_path(folder))


def _model(spark: SparkSession, folder: str):
    staged = open_load(spark, folder).staged
    return staged, facts.fact_rows(staged)


# Sources and staging.

def select_extract_files(spark: SparkSession, folder: str) -> DataFrame:
    listing = extract.read_listing(spark, folder)
    files = landing.select_extract_files(listing)
    landing.require_extract_files(files)
    return files


def extract_headers(spark: SparkSession, folder: str) -> DataFrame:
    return landing.extract_headers(extract.read_listing(spark, folder))


def missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    return landing.missing_columns(extract.read_listing(spark, folder))


def clean_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return staging.clean_numeric(extract.read_raw_spread(spark, folder))


def parse_dates_dayfirst(spark: SparkSession, folder: str) -> DataFrame:
    return staging.parse_dates(extract.read_raw_spread(spark, folder))


def stage_sales(spark: SparkSession, folder: str) -> DataFrame:
    return open_load(spark, folder).staged


def sales_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return open_load(spark, folder).rejects


def sample_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return staging.sample_rejects(open_load(spark, folder).rejects)


def order_date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return staging.order_date_bounds(open_load(spark, folder).staged)


def duplicate_sales_rows(spark: SparkSession, folder: str) -> DataFrame:
    return staging.duplicate_sales_rows(extract.spread(open_load(spark, folder, check_columns=False).rows))


def column_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return staging.column_quality_profile(extract.spread(open_load(spark, folder, check_columns=False).rows))


def key_variants(spark: SparkSession, folder: str) -> DataFrame:
    return staging.key_variants(open_load(spark, folder).staged)


def ambiguous_dates(spark: SparkSession, folder: str) -> DataFrame:
    load = open_load(spark, folder, check_columns=False)
    return staging.ambiguous_dates(extract.spread(load.rows), load.files)


def file_lineage_summary(spark: SparkSession, folder: str) -> DataFrame:
    load = open_load(spark, folder)
    return lineage.file_lineage_summary(load.files, load.cleaned)


# The model.

def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_date(open_load(spark, folder).staged)


def dim_loyalty_program(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_loyalty_program(open_load(spark, folder).staged)


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_customer(open_load(spark, folder).staged)


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_product(open_load(spark, folder).staged)


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_store(open_load(spark, folder).staged)


def dim_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_customer_history(open_load(spark, folder).staged)


def dim_product_history(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_product_history(open_load(spark, folder).staged)


def dim_store_history(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_store_history(open_load(spark, folder).staged)


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return facts.fact_sales(open_load(spark, folder).staged)


def warehouse(spark: SparkSession, folder: str) -> quality.Warehouse:
    staged = open_load(spark, folder).staged
    return quality.Warehouse(
        dim_date=dimensions.dim_date(staged),
        dim_loyalty_program=dimensions.dim_loyalty_program(staged),
        dim_customer=dimensions.dim_customer(staged),
        dim_product=dimensions.dim_product(staged),
        dim_store=dimensions.dim_store(staged),
        fact_sales=facts.fact_sales(staged),
    )


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_primary_keys(warehouse(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(warehouse(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(warehouse(spark, folder))


def validation_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validation_metrics(open_load(spark, folder).staged)


# Reports.

def sales_wide(spark: SparkSession, folder: str) -> DataFrame:
    staged = open_load(spark, folder).staged
    return wide.sales_wide(
        facts.fact_sales(staged), dimensions.dim_store(staged), dimensions.dim_customer(staged),
        dimensions.dim_product(staged), dimensions.dim_loyalty_program(staged),
    )


def sales_wide_current_program(spark: SparkSession, folder: str) -> DataFrame:
    staged = open_load(spark, folder).staged
    return wide.sales_wide_current_program(
        facts.fact_sales(staged), dimensions.dim_store(staged), dimensions.dim_customer(staged),
        dimensions.dim_product(staged), dimensions.dim_loyalty_program(staged),
    )


def kpi_headline(spark: SparkSession, folder: str) -> DataFrame:
    _, fact = _model(spark, folder)
    return kpis.kpi_headline(fact)


def kpi_store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    staged, fact = _model(spark, folder)
    return kpis.kpi_store_revenue(fact, dimensions.dim_store(staged))


def kpi_loyalty_repeat_sales(spark: SparkSession, folder: str) -> DataFrame:
    staged, fact = _model(spark, folder)
    return kpis.kpi_loyalty_repeat_sales(fact, dimensions.dim_loyalty_program(staged))


def kpi_category_profit(spark: SparkSession, folder: str) -> DataFrame:
    staged, fact = _model(spark, folder)
    return kpis.kpi_category_profit(fact, dimensions.dim_product(staged))


def kpi_discount_effect(spark: SparkSession, folder: str) -> DataFrame:
    _, fact = _model(spark, folder)
    return kpis.kpi_discount_effect(fact)


def kpi_yearly_performance(spark: SparkSession, folder: str) -> DataFrame:
    staged, fact = _model(spark, folder)
    return kpis.kpi_yearly_performance(fact, dimensions.dim_date(staged))


def kpi_weekday_weekend(spark: SparkSession, folder: str) -> DataFrame:
    staged, fact = _model(spark, folder)
    return kpis.kpi_weekday_weekend(fact, dimensions.dim_date(staged))


def kpi_region_performance(spark: SparkSession, folder: str) -> DataFrame:
    staged, fact = _model(spark, folder)
    return kpis.kpi_region_performance(fact, dimensions.dim_store(staged))


def kpi_category_brand_share(spark: SparkSession, folder: str) -> DataFrame:
    staged, fact = _model(spark, folder)
    return kpis.kpi_category_brand_share(fact, dimensions.dim_product(staged))


def kpi_yoy(spark: SparkSession, folder: str) -> DataFrame:
    staged, fact = _model(spark, folder)
    return kpis.kpi_yoy(fact, dimensions.dim_date(staged))


def kpi_mom(spark: SparkSession, folder: str) -> DataFrame:
    staged, fact = _model(spark, folder)
    return kpis.kpi_mom(fact, dimensions.dim_date(staged))


def kpi_loyalty_tier_revenue(spark: SparkSession, folder: str) -> DataFrame:
    staged, fact = _model(spark, folder)
    return kpis.kpi_loyalty_tier_revenue(fact, dimensions.dim_loyalty_program(staged))


def kpi_shipping_impact(spark: SparkSession, folder: str) -> DataFrame:
    staged, fact = _model(spark, folder)
    return kpis.kpi_shipping_impact(fact, dimensions.dim_product(staged))


def kpi_customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    _, fact = _model(spark, folder)
    return kpis.kpi_customer_summary(fact)


def kpi_store_summary(spark: SparkSession, folder: str) -> DataFrame:
    staged, fact = _model(spark, folder)
    return kpis.kpi_store_summary(fact, dimensions.dim_store(staged))


def kpi_region_monthly(spark: SparkSession, folder: str) -> DataFrame:
    staged, fact = _model(spark, folder)
    return kpis.kpi_region_monthly(fact, dimensions.dim_store(staged), dimensions.dim_date(staged))


def kpi_store_type_performance(spark: SparkSession, folder: str) -> DataFrame:
    staged, fact = _model(spark, folder)
    return kpis.kpi_store_type_performance(fact, dimensions.dim_store(staged))


def kpi_manager_performance(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_manager_performance(open_load(spark, folder).staged)


def kpi_like_for_like(spark: SparkSession, folder: str) -> DataFrame:
    staged, fact = _model(spark, folder)
    return kpis.kpi_like_for_like(fact, dimensions.dim_date(staged))


def kpi_top_products(spark: SparkSession, folder: str) -> DataFrame:
    staged, fact = _model(spark, folder)
    return kpis.kpi_top_products(fact, dimensions.dim_product(staged))


def kpi_new_returning_monthly(spark: SparkSession, folder: str) -> DataFrame:
    staged, fact = _model(spark, folder)
    return kpis.kpi_new_returning_monthly(fact, dimensions.dim_date(staged))


def loyalty_program_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    staged, fact = _model(spark, folder)
    return kpis.loyalty_program_mismatch(fact, dimensions.dim_customer(staged))


def future_dated_sales(spark: SparkSession, folder: str) -> DataFrame:
    load = open_load(spark, folder)
    return lineage.future_dated_sales(facts.fact_rows(load.staged), load.listing)


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    _, fact = _model(spark, folder)
    return estimates.approx_distinct_customers(fact)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    staged, fact = _model(spark, folder)
    return estimates.approx_order_value_quantiles(fact, dimensions.dim_store(staged))


def revenue_trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    staged, fact = _model(spark, folder)
    return forecast.revenue_trend_forecast(kpis.kpi_mom(fact, dimensions.dim_date(staged)))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    _, fact = _model(spark, folder)
    return customers.customer_rfm_scores(fact)


def customer_segments_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    _, fact = _model(spark, folder)
    return customers.customer_segments_kmeans(fact)


def kpi_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    staged, fact = _model(spark, folder)
    return customers.cohort_retention(fact, dimensions.dim_date(staged))


def kpi_products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    _, fact = _model(spark, folder)
    return baskets.products_bought_together(fact)


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    _, fact = _model(spark, folder)
    return baskets.recommend_products(fact, baskets.products_bought_together(fact))


def kpi_loyalty_switch_effect(spark: SparkSession, folder: str) -> DataFrame:
    staged, fact = _model(spark, folder)
    return customers.loyalty_switch_effect(fact, dimensions.dim_loyalty_program(staged), dimensions.dim_date(staged))


def sales_amount_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return quality.amount_mismatches(open_load(spark, folder).staged)


def legacy_double_counts(spark: SparkSession, folder: str) -> DataFrame:
    _, fact = _model(spark, folder)
    legacy = facts.fact_rows(staging.stage_sales(extract.spread(extract.read_legacy(spark, folder))))
    return overlap.double_counted_sales(fact, legacy)


# The warehouse load.

def warehouse_root(spark: SparkSession) -> str:
    """A new warehouse location under the session's shared checkpoint folder."""
    from tillhouse.session import scratch_path

    return scratch_path(spark, "warehouse")


def build_warehouse(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the whole load into ``root`` (a new location by default); returns the validation counts."""
    from tillhouse.plans import warehouse as wh

    return wh.build_warehouse(
        spark, extract.read_listing(spark, folder), extract.read_raw(spark, folder), root or warehouse_root(spark)
    )
