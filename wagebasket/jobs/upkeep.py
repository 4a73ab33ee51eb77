"""Jobs that load, repair and revise stored tables. Source tables are never modified."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wagebasket.editions import compare_editions
from wagebasket.folders import resolve_output_folder, pin
from wagebasket.jobs.common import cast_decimals_to_double, overwrite_table
from wagebasket.mart_views import DerivedMarts
from wagebasket.parallel import map_concurrently
from wagebasket.plans import annual, cleaning, marts, revisions
from wagebasket.sources import price_files
from wagebasket.sources.tables import Sources
from wagebasket.streaming.mart import IncrementalMart
from wagebasket.streaming.revisions import RevisedPrices
from wagebasket.study import MACRO_SOURCES, MART_SOURCES

# Default as-of date for point-in-time jobs.
CUTOFF = date(2016, 1, 1)


def load_price_files(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming price files, write valid lines as quotes and quarantine malformed ones."""
    parsed = pin(
        price_files.parse_price_lines(Sources(spark, source_dir)["price_file_lines"])
    )
    price_files.store_price_lines(parsed, resolve_output_folder(spark, output_dir))
    return cast_decimals_to_double(
        parsed.select("line_id", "status", *price_files.FIELDS)
    )


def extend_study_from_files(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the study with new quotes from incoming files and count changed rows per output."""
    sources = Sources(spark, source_dir)
    lines, *_ = sources.require("price_file_lines", *MART_SOURCES, *MACRO_SOURCES)
    folder = f"{resolve_output_folder(spark, output_dir)}/extend_study_from_files"
    parsed = pin(price_files.parse_price_lines(lines))
    new_quotes = overwrite_table(
        price_files.new_quotes(parsed, sources["prices"]), folder, "new_quotes"
    )
    overwrite_table(
        price_files.get_rejected_lines(parsed, new_quotes), folder, "quarantined_lines"
    )
    return compare_editions(sources, new_quotes, folder)


def validate_facts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split prices and payroll into clean and quarantine tables, and return the rejected IDs."""
    sources = Sources(spark, source_dir)
    folder = resolve_output_folder(spark, output_dir)
    payroll_lookups = (
        "industries",
        "payroll_value_types",
        "payroll_calculations",
        "payroll_units",
    )
    validated = {
        "payroll": cleaning.validate_payroll(
            *sources.require("payroll", *payroll_lookups)
        ),
        "prices": cleaning.validate_prices(
            *sources.require("prices", "categories", "price_regions")
        ),
    }

    def split_and_write(name: str) -> DataFrame:
        by_id = cleaning.dealt_by_id(validated[name], sources[name])
        overwrite_table(cleaning.get_valid_rows(by_id), folder, f"clean_{name}")
        quarantined = overwrite_table(
            cleaning.get_rejected_rows(by_id), folder, f"quarantined_{name}"
        )
        return quarantined.select(
            lit(name).alias("table_name"), "id", "copies", "reason"
        )

    return DataFrame.union(*map_concurrently(spark, split_and_write, validated))


def swap_unit_codes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the payroll with its two unit codes swapped, to fix an extract that reversed them."""
    swapped = cleaning.swap_unit_codes(Sources(spark, source_dir)["payroll"])
    return cast_decimals_to_double(
        overwrite_table(
            swapped, resolve_output_folder(spark, output_dir), "swapped_payroll"
        )
    )


def repair_units_and_restate(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the payroll with only incorrect unit codes swapped, and return the effect on wages."""
    payroll = Sources(spark, source_dir)["payroll"]
    overwrite_table(
        cleaning.repair_units(payroll),
        resolve_output_folder(spark, output_dir),
        "repaired_payroll",
    )
    return cast_decimals_to_double(cleaning.unit_repair_effect(payroll))


def apply_price_revisions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the revisions into a stored copy of the prices and return the current quotes."""
    prices, price_revisions = Sources(spark, source_dir).require(
        "prices", "price_revisions"
    )
    table = RevisedPrices(
        spark, f"{resolve_output_folder(spark, output_dir)}/revised_prices"
    )
    table.add(prices)
    table.merge(price_revisions)
    return cast_decimals_to_double(table.read())


def price_versions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each quote with its validity interval (SCD Type 2)."""
    prices, price_revisions = Sources(spark, source_dir).require(
        "prices", "price_revisions"
    )
    history = revisions.price_versions(prices, price_revisions)
    return cast_decimals_to_double(
        overwrite_table(
            history, resolve_output_folder(spark, output_dir), "price_versions"
        )
    )


def prices_at_cutoff(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the quotes as of the start of the `cutoff` date, to reproduce historical results."""
    prices, price_revisions = Sources(spark, source_dir).require(
        "prices", "price_revisions"
    )
    return cast_decimals_to_double(
        revisions.apply_revisions_as_of(
            prices, price_revisions, datetime.combine(cutoff, time.min)
        )
    )


def annual_price_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how late-arriving quotes changed previously published annual prices."""
    tables = Sources(spark, source_dir).require("prices", "categories")
    return cast_decimals_to_double(revisions.find_annual_price_restatements(*tables))


def refresh_mart(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Incrementally refresh the stored mart and compare it with its state at `cutoff`."""
    payroll, industries, prices, categories = Sources(spark, source_dir).require(
        *MART_SOURCES
    )
    folder = f"{resolve_output_folder(spark, output_dir)}/refresh_mart"
    mart = IncrementalMart(folder, industries, categories)
    return cast_decimals_to_double(
        mart.changes_since(mart.catch_up(payroll, prices, cutoff))
    )


def cleaned_mart(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a mart built from revised and repaired sources, and compare it with the raw mart."""
    sources = Sources(spark, source_dir)
    payroll, industries, prices, categories, price_revisions = sources.require(
        *MART_SOURCES, "price_revisions"
    )
    clean_tables = [
        annual.annual_prices(
            cleaning.clean_prices(prices, price_revisions), categories
        ),
        annual.annual_wages(cleaning.clean_payroll(payroll, industries), industries),
    ]
    clean_tables = map_concurrently(spark, pin, clean_tables)
    overwrite_table(
        marts.sorted_mart(*clean_tables),
        resolve_output_folder(spark, output_dir),
        "cleaned_mart",
    )
    raw_columns = {
        f"raw_{name}": col("other")[name] for name in ("avg_price", "avg_salary")
    }
    comparison = marts.join_marts_for_comparison(
        *clean_tables, *DerivedMarts(sources).annual_tables()
    )
    return cast_decimals_to_double(comparison.withColumns(raw_columns).drop("other"))
