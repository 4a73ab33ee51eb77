"""Data quality checks to run on a source delivery before it is used."""

from pyspark.sql import DataFrame, SparkSession

from wagebasket.jobs.common import cast_decimals_to_double
from wagebasket.plans import audits, reconciliation
from wagebasket.sources.tables import Sources
from wagebasket.study import MACRO_SOURCES, MART_SOURCES


def payroll_code_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count payroll rows by value type and unit to detect swapped unit codes."""
    tables = Sources(spark, source_dir).require(
        "payroll", "payroll_value_types", "payroll_units"
    )
    return audits.audit_code_pairs(*tables)


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows, nulls and distinct values for each source column the study reads."""
    table_names = (*MART_SOURCES, *MACRO_SOURCES)
    return audits.profile_tables(
        dict(zip(table_names, Sources(spark, source_dir).require(*table_names)))
    )


def source_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the period range of each fact table to show which years are comparable."""
    tables = Sources(spark, source_dir).require("payroll", "prices", "economies")
    return audits.source_coverage(*tables)


def lookup_link_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """List orphaned foreign keys and unused lookup codes."""
    table_names = [
        name for fk in audits.FOREIGN_KEYS for name in (fk.table, fk.code_list)
    ]
    return audits.audit_foreign_keys(
        dict(zip(table_names, Sources(spark, source_dir).require(*table_names)))
    )


def repeated_price_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicate (category, region, period) keys and whether their prices conflict."""
    return cast_decimals_to_double(
        audits.repeated_price_keys(Sources(spark, source_dir)["prices"])
    )


def payroll_missing_quarters(spark: SparkSession, source_dir: str) -> DataFrame:
    """List missing quarterly wage and headcount values for each industry and the total."""
    tables = Sources(spark, source_dir).require(
        "payroll", "industries", "payroll_value_types", "payroll_calculations"
    )
    return audits.payroll_missing_quarters(*tables)


def reconcile_price_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each national price with the mean regional price for the same period."""
    totals = reconciliation.aggregate_price_period_totals(
        Sources(spark, source_dir)["prices"]
    )
    return reconciliation.reconcile_price_totals(totals)


def reconcile_wage_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each quarter's all-industry wage with the per-industry wages."""
    return reconciliation.reconcile_wage_totals(Sources(spark, source_dir)["payroll"])


def mart_row_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the payroll and price rows included in the mart and those excluded by each rule."""
    tables = Sources(spark, source_dir).require("payroll", "prices", "categories")
    return audits.mart_row_accounting(*tables)
