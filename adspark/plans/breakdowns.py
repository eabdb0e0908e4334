"""Facts of the breakdown feeds, and of the weekly and monthly account feeds.

Several breakdown feeds share a landing table; each is replayed from its own
rows alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adspark.plans.facts import fact_query


def age_report(spark: SparkSession, base: str) -> DataFrame:
    """Daily ad metrics by age group."""
    return fact_query(spark, base, "age_report")


def age_report_actions(spark: SparkSession, base: str) -> DataFrame:
    """Daily action counts by age group."""
    return fact_query(spark, base, "age_report_actions")


def age_report_action_values(spark: SparkSession, base: str) -> DataFrame:
    """Daily action values by age group."""
    return fact_query(spark, base, "age_report_action_values")


def age_report_conversions(spark: SparkSession, base: str) -> DataFrame:
    """Daily conversion counts by age group."""
    return fact_query(spark, base, "age_report_conversions")


def age_report_conversion_values(spark: SparkSession, base: str) -> DataFrame:
    """Daily conversion values by age group."""
    return fact_query(spark, base, "age_report_conversion_values")


def gender_report(spark: SparkSession, base: str) -> DataFrame:
    """Daily ad metrics by gender."""
    return fact_query(spark, base, "gender_report")


def gender_report_actions(spark: SparkSession, base: str) -> DataFrame:
    """Daily action counts by gender."""
    return fact_query(spark, base, "gender_report_actions")


def gender_report_action_values(spark: SparkSession, base: str) -> DataFrame:
    """Daily action values by gender."""
    return fact_query(spark, base, "gender_report_action_values")


def gender_report_conversions(spark: SparkSession, base: str) -> DataFrame:
    """Daily conversion counts by gender."""
    return fact_query(spark, base, "gender_report_conversions")


def gender_report_conversion_values(spark: SparkSession, base: str) -> DataFrame:
    """Daily conversion values by gender."""
    return fact_query(spark, base, "gender_report_conversion_values")


def dma_report(spark: SparkSession, base: str) -> DataFrame:
    """Daily ad metrics by market area."""
    return fact_query(spark, base, "dma_report")


def dma_report_actions(spark: SparkSession, base: str) -> DataFrame:
    """Daily action counts by market area."""
    return fact_query(spark, base, "dma_report_actions")


def dma_report_action_values(spark: SparkSession, base: str) -> DataFrame:
    """Daily action values by market area."""
    return fact_query(spark, base, "dma_report_action_values")


def dma_report_conversions(spark: SparkSession, base: str) -> DataFrame:
    """Daily conversion counts by market area."""
    return fact_query(spark, base, "dma_report_conversions")


def dma_report_conversion_values(spark: SparkSession, base: str) -> DataFrame:
    """Daily conversion values by market area."""
    return fact_query(spark, base, "dma_report_conversion_values")


def platform_report(spark: SparkSession, base: str) -> DataFrame:
    """Daily ad metrics by publisher platform."""
    return fact_query(spark, base, "platform_report")


def platform_report_actions(spark: SparkSession, base: str) -> DataFrame:
    """Daily action counts by publisher platform."""
    return fact_query(spark, base, "platform_report_actions")


def platform_report_action_values(spark: SparkSession, base: str) -> DataFrame:
    """Daily action values by publisher platform."""
    return fact_query(spark, base, "platform_report_action_values")


def platform_report_conversions(spark: SparkSession, base: str) -> DataFrame:
    """Daily conversion counts by publisher platform."""
    return fact_query(spark, base, "platform_report_conversions")


def platform_report_conversion_values(spark: SparkSession, base: str) -> DataFrame:
    """Daily conversion values by publisher platform."""
    return fact_query(spark, base, "platform_report_conversion_values")


def monthly_age_report(spark: SparkSession, base: str) -> DataFrame:
    """Monthly ad metrics by age group."""
    return fact_query(spark, base, "monthly_age_report")


def monthly_age_report_actions(spark: SparkSession, base: str) -> DataFrame:
    """Monthly action counts by age group."""
    return fact_query(spark, base, "monthly_age_report_actions")


def monthly_country_report(spark: SparkSession, base: str) -> DataFrame:
    """Monthly ad metrics by country."""
    return fact_query(spark, base, "monthly_country_report")


def monthly_country_report_actions(spark: SparkSession, base: str) -> DataFrame:
    """Monthly action counts by country."""
    return fact_query(spark, base, "monthly_country_report_actions")


def monthly_device_report(spark: SparkSession, base: str) -> DataFrame:
    """Monthly ad metrics by device platform."""
    return fact_query(spark, base, "monthly_device_report")


def monthly_device_report_actions(spark: SparkSession, base: str) -> DataFrame:
    """Monthly action counts by device platform."""
    return fact_query(spark, base, "monthly_device_report_actions")


def monthly_gender_report(spark: SparkSession, base: str) -> DataFrame:
    """Monthly ad metrics by gender."""
    return fact_query(spark, base, "monthly_gender_report")


def monthly_gender_report_actions(spark: SparkSession, base: str) -> DataFrame:
    """Monthly action counts by gender."""
    return fact_query(spark, base, "monthly_gender_report_actions")


def monthly_impression_device_report(spark: SparkSession, base: str) -> DataFrame:
    """Monthly ad metrics by impression device."""
    return fact_query(spark, base, "monthly_impression_device_report")


def monthly_impression_device_report_actions(spark: SparkSession, base: str) -> DataFrame:
    """Monthly action counts by impression device."""
    return fact_query(spark, base, "monthly_impression_device_report_actions")


def monthly_platform_report(spark: SparkSession, base: str) -> DataFrame:
    """Monthly ad metrics by publisher platform."""
    return fact_query(spark, base, "monthly_platform_report")


def monthly_platform_report_actions(spark: SparkSession, base: str) -> DataFrame:
    """Monthly action counts by publisher platform."""
    return fact_query(spark, base, "monthly_platform_report_actions")


def monthly_region_report(spark: SparkSession, base: str) -> DataFrame:
    """Monthly ad metrics by region."""
    return fact_query(spark, base, "monthly_region_report")


def monthly_region_report_actions(spark: SparkSession, base: str) -> DataFrame:
    """Monthly action counts by region."""
    return fact_query(spark, base, "monthly_region_report_actions")


def weekly_publisher_platform_account_report(spark: SparkSession, base: str) -> DataFrame:
    """Weekly account metrics by publisher platform."""
    return fact_query(spark, base, "weekly_publisher_platform_account_report")


def weekly_publisher_platform_account_report_actions(spark: SparkSession, base: str) -> DataFrame:
    """Weekly account action counts by publisher platform."""
    return fact_query(spark, base, "weekly_publisher_platform_account_report_actions")


def monthly_publisher_platform_account_report(spark: SparkSession, base: str) -> DataFrame:
    """Monthly account metrics by publisher platform."""
    return fact_query(spark, base, "monthly_publisher_platform_account_report")


def monthly_publisher_platform_account_report_actions(spark: SparkSession, base: str) -> DataFrame:
    """Monthly account action counts by publisher platform."""
    return fact_query(spark, base, "monthly_publisher_platform_account_report_actions")
