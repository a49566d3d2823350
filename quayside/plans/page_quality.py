"""Data quality checks for landed indicator pages: invalid records and batches, missing pages and catalog gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    row_number,
    zeroifnull,
)

from quayside.operators.validation import Rules, find_violations
from quayside.policy import COUNTRIES, MIN_INDICATORS_PER_BATCH
from quayside.sources.indicator_pages import (
    INDICATOR_ENDPOINT,
    parse_catalog_entries,
    parse_pages,
)

# Leaves enough headroom in a bigint to add 1 to a full bitset without overflow.
_PAGES_PER_BITSET = 62


def find_record_errors(records: DataFrame) -> DataFrame:
    """Return one row per indicator record and violated rule. A missing ``value`` is not an error."""
    return find_violations(
        records, ["page_id", "record_no", "batch_id"], _record_rules(), "error"
    )


def batch_verdicts(
    records: DataFrame, pages: DataFrame, min_indicators: int = MIN_INDICATORS_PER_BATCH
) -> DataFrame:
    """Validate each batch in ``pages``. A valid batch has records, no record errors and enough indicators."""
    error_count = sum(
        is_violated.cast("int") for is_violated in _record_rules().values()
    )
    per_indicator = records.groupBy("batch_id", "indicator_code").agg(
        count("*").alias("n_records"), F.sum(error_count).alias("n_errors")
    )
    return (
        per_indicator.unionByName(pages.select("batch_id"), allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(
            zeroifnull(F.sum("n_records")).alias("n_records"),
            count("n_records").alias("n_indicators"),
            zeroifnull(F.sum("n_errors")).alias("n_errors"),
        )
        .withColumn(
            "is_valid",
            expr("n_records > 0 and n_errors = 0")
            & (col("n_indicators") >= min_indicators),
        )
    )


def find_page_gaps(pages: DataFrame) -> DataFrame:
    """Report how many of the expected pages landed in a usable state for each paginated request.

    Page numbers are aggregated into bitsets before the shuffle, and the expected range is never
    materialised, so neither a high page volume nor a huge reported page count overloads one task.
    """
    request_keys = ["batch_id", "requested_indicator"]
    parsed_pages = parse_pages(pages, INDICATOR_ENDPOINT).selectExpr(
        *request_keys,
        "records is null as unusable",
        "if(records is null, null, stated_pages) as stated_pages",
        "if(records is null or page_no < 1, null, page_no - 1) as page_index",
    )
    bitsets = parsed_pages.groupBy(
        *request_keys,
        expr(f"coalesce(page_index div {_PAGES_PER_BITSET}, 0)").alias("block"),
    ).agg(
        expr(
            f"coalesce(bit_or(shiftleft(1L, page_index % {_PAGES_PER_BITSET})), 0)"
        ).alias("bits"),
        F.max("stated_pages").alias("stated_pages"),
        count_if("unusable").alias("n_unusable"),
    )

    request_window = Window.partitionBy(*request_keys)
    bitsets = bitsets.withColumns(
        {
            "pages_expected": greatest(
                F.max("stated_pages").over(request_window), lit(1)
            ),
            "blocks_before": row_number()
            .over(request_window.orderBy("block"))
            .cast("bigint")
            - 1,
        }
    )
    expected_in_block = f"int(greatest(least(pages_expected - block * {_PAGES_PER_BITSET}, {_PAGES_PER_BITSET}), 0))"
    # Adding 1 flips the bits up to and including the lowest zero, which is the first missing page.
    first_gap = "if(block > blocks_before, 1, bit_count(bits ^ (bits + 1)))"
    return (
        bitsets.withColumn("first_gap", expr(first_gap))
        .groupBy(*request_keys, "pages_expected")
        .agg(
            expr(
                f"sum(bit_count(bits & (shiftleft(1L, {expected_in_block}) - 1)))"
            ).alias("pages_landed"),
            coalesce(
                expr(
                    f"min(blocks_before * {_PAGES_PER_BITSET} + first_gap) filter (where first_gap <= {_PAGES_PER_BITSET})"
                ),
                count("*") * _PAGES_PER_BITSET + 1,
            ).alias("first_gap"),
            F.sum("n_unusable").alias("n_unusable"),
        )
        .selectExpr(
            *request_keys,
            "pages_expected",
            "pages_landed",
            "if(first_gap <= pages_expected, first_gap, null) as first_missing_page",
            "n_unusable",
            "pages_landed = pages_expected as is_complete",
        )
    )


def summarise_catalog_codes(pages: DataFrame) -> DataFrame:
    """Return each catalog country code with its batch count and first/last seen timestamps."""
    return (
        parse_catalog_entries(pages)
        .groupBy("country_code")
        .agg(
            count_distinct("batch_id").alias("n_batches"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def find_unlisted_countries(
    pages: DataFrame,
    expected_codes: Sequence[str] = COUNTRIES,
    batches: DataFrame | None = None,
) -> DataFrame:
    """Return the expected countries missing from each batch's catalog, or all of them if it has no catalog.

    Callers that already have the pages' ``batch_id`` values can pass them as ``batches`` to avoid a scan.
    """
    batches = pages if batches is None else batches
    catalog_entries = parse_catalog_entries(pages).where(
        col("country_code").isin(*expected_codes)
    )
    return (
        catalog_entries.unionByName(
            batches.select("batch_id"), allowMissingColumns=True
        )
        .groupBy("batch_id")
        .agg(collect_set("country_code").alias("listed"))
        .select(
            "batch_id",
            explode(array_except(lit(list(expected_codes)), "listed")).alias(
                "country_code"
            ),
        )
    )


def _record_rules() -> Rules:
    return {
        "Missing country_code": expr("coalesce(country_code, '') = ''"),
        "Missing indicator_code": expr("coalesce(indicator_code, '') = ''"),
        "Missing year": col("year").isNull(),
    }
