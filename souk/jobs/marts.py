"""KPI views and analytics over the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.plans import activity, analytics, marts
from souk.plans.build import StarBuilder
from souk.session import new_work_dir
from souk.sinks import Warehouse


def _b(spark: SparkSession, tables_dir: str) -> StarBuilder:
    return StarBuilder(spark, tables_dir)


def sales_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI view per city, month and Ramadan flag."""
    b = _b(spark, tables_dir)
    return marts.sales_by_region(b.fact_rows, b.dim_date, b.dim_region, b.calendar_rows)


def category_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI view per category, subcategory, brand, price band, month and Ramadan flag."""
    b = _b(spark, tables_dir)
    return marts.category_performance(b.fact_rows, b.dim_date, b.dim_product, b.calendar_rows)


def monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI view per month and Ramadan flag."""
    b = _b(spark, tables_dir)
    return marts.monthly_kpis(b.fact_rows, b.dim_date, b.calendar_rows)


def order_lines_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact lines with calendar, city and product attributes."""
    b = _b(spark, tables_dir)
    return analytics.order_lines_enriched(b.fact_rows, b.dim_date, b.dim_region, b.dim_product, b.calendar_rows)


def view_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: overall revenue against regional plus unknown-city revenue."""
    b = _b(spark, tables_dir)
    monthly = marts.monthly_kpis(b.fact_rows, b.dim_date, b.calendar_rows)
    regional = marts.sales_by_region(b.fact_rows, b.dim_date, b.dim_region, b.calendar_rows)
    return analytics.view_reconciliation(monthly, regional, b.fact_rows, b.dim_date, b.dim_region, b.calendar_rows)


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales over the calendar, empty days as zero."""
    b = _b(spark, tables_dir)
    return analytics.daily_revenue(b.fact_rows, b.dim_date, b.calendar_rows)


def revenue_ytd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue and its year-to-date running total."""
    b = _b(spark, tables_dir)
    return analytics.revenue_ytd(b.fact_rows, b.dim_date, b.calendar_rows)


def yoy_monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue against the same month a year earlier."""
    b = _b(spark, tables_dir)
    return analytics.yoy_monthly_growth(b.fact_rows, b.dim_date, b.calendar_rows)


def courier_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per courier: lines, outcomes, revenue and mean delivery time."""
    b = _b(spark, tables_dir)
    return analytics.courier_performance(b.fact_rows, b.dim_date, b.calendar_rows)


def delivery_lead_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery-time distribution per region and year."""
    b = _b(spark, tables_dir)
    return analytics.delivery_lead_times(b.fact_rows, b.dim_date, b.dim_region, b.calendar_rows)


def payment_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue split by payment mode."""
    b = _b(spark, tables_dir)
    return analytics.payment_mix_by_month(b.fact_rows, b.dim_date, b.calendar_rows)


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fact customer id: first and last orders, volumes, revenue, returns, known."""
    b = _b(spark, tables_dir)
    return analytics.customer_order_summary(b.fact_rows, b.dim_date, b.customer_ids, b.calendar_rows)


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer."""
    b = _b(spark, tables_dir)
    summary = analytics.customer_order_summary(b.fact_rows, b.dim_date, b.customer_ids, b.calendar_rows)
    return analytics.rfm_scores(summary, b.as_of)


def top_products_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five best-selling products per administrative region."""
    b = _b(spark, tables_dir)
    return analytics.top_products_by_region(b.fact_rows, b.dim_region)


def ramadan_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily revenue in Ramadan against other days, per category and year."""
    b = _b(spark, tables_dir)
    return analytics.ramadan_uplift(b.fact_rows, b.dim_date, b.dim_product, b.calendar_rows)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cohort retention."""
    b = _b(spark, tables_dir)
    return analytics.cohort_retention(b.fact_rows, b.dim_date, b.calendar_rows)


def new_vs_returning_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-time against returning customers per month."""
    b = _b(spark, tables_dir)
    return analytics.new_vs_returning_customers(b.fact_rows, b.dim_date, b.calendar_rows)


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per day of the week."""
    b = _b(spark, tables_dir)
    return analytics.weekday_profile(b.fact_rows, b.dim_date, b.calendar_rows)


def category_share_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category shares of each zone's revenue."""
    b = _b(spark, tables_dir)
    return analytics.category_share_by_zone(b.fact_rows, b.dim_region, b.dim_product)


def returns_by_category_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return rate per category and payment mode."""
    b = _b(spark, tables_dir)
    return analytics.returns_by_category_payment(b.fact_rows, b.dim_product)


def order_status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly lines and revenue per normalized status."""
    b = _b(spark, tables_dir)
    return analytics.order_status_mix(b.fact_rows, b.dim_date, b.calendar_rows)


def inactive_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales of products marked inactive in the current catalogue."""
    b = _b(spark, tables_dir)
    return analytics.inactive_product_sales(b.fact_rows, b.dim_date, b.dim_product, b.calendar_rows)


def channel_customer_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spending in the first year after signup, per acquisition channel."""
    b = _b(spark, tables_dir)
    return analytics.channel_customer_value(b.fact_rows, b.clean_customers)


def rolling_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers of the last 1, 3 and 12 months, per month and region."""
    b = _b(spark, tables_dir)
    wh = Warehouse(spark, new_work_dir(spark, "activity"))
    activity.add_activity(wh, b.fact_rows, b.dim_date, b.dim_region, b.calendar_rows)
    return activity.rolling_active_customers(wh, b.dim_region)
