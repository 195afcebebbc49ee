"""Sales rep territories: sectors, regions and home locations.

A rep's sector has two sources. The ERP sector determines the region and access codes. The manually
maintained sector, from the rep lists in the `sectors` table, determines the home location.
`check_lookups` reports mismatches between them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.geo import in_range
from fieldbook.functions.labels import matching_condition_names
from fieldbook.functions.numbers import money_sum, monthly_mean
from fieldbook.functions.text import clean_text, fold_name, null_to_empty, slug
from fieldbook.operators.skew import lookup
from fieldbook.rules import DEFAULT_HOME, SALES_CLASSES


def summarise_owners(portfolio: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate `customer_count` and `extra_aggs` per owning rep, with cleaned name and sector."""
    return (
        portfolio.groupBy("rep_id", "rep_name", "sector")
        .agg(F.count("*").alias("customer_count"), *extra_aggs)
        .withColumns({name: clean_text(name) for name in ("rep_name", "sector")})
    )


def distinct_reps(rows: DataFrame) -> DataFrame:
    """Return the distinct non-null `rep_id` values."""
    return rows.select("rep_id").filter(F.isnotnull("rep_id")).distinct()


def with_region(rows: DataFrame, sectors: DataFrame) -> DataFrame:
    """Add `sector_key`, the ERP sector normalized for accents and case, and its `region`."""
    regions = sectors.select(F.col("sector").alias("sector_key"), "region")
    return rows.withColumn("sector_key", fold_name("sector")).join(
        regions, "sector_key", "left"
    )


def build_rep_directory(portfolio: DataFrame, sectors: DataFrame) -> DataFrame:
    """List reps who own customers, with their sector (name, key, slug), region and customer count."""
    return with_region(summarise_owners(portfolio), sectors).select(
        "rep_id",
        "rep_name",
        "sector",
        "sector_key",
        slug("sector").alias("sector_slug"),
        "region",
        "customer_count",
    )


def get_sector_listings(sectors: DataFrame) -> DataFrame:
    """Return each listed rep's alphabetically first `sector` and the count of sectors listing them."""
    listings = sectors.select(
        "sector", F.explode(F.array_distinct("rep_ids")).alias("rep_id")
    )
    return listings.groupBy("rep_id").agg(
        F.min("sector").alias("sector"), F.count("*").alias("listing_count")
    )


def collect_sector_digests(sectors: DataFrame) -> DataFrame:
    """Return the `digests` of the primary and alias access codes for each `sector_key`."""
    digests = F.concat(F.array("digest"), F.coalesce("alias_digests", F.array()))
    return sectors.select(
        F.col("sector").alias("sector_key"), F.array_compact(digests).alias("digests")
    )


def resolve_rep_homes(
    rows: DataFrame,
    sectors: DataFrame,
    default_home: tuple[float, float] = DEFAULT_HOME,
) -> DataFrame:
    """Resolve the manually maintained sector, label and home location of every rep in `rows`.

    For reps not listed in any sector, the sector falls back to `rep_id`. If the sector has no valid
    coordinates, the home falls back to `default_home`.
    """
    homes = sectors.filter(in_range("home_lat", "home_lon")).select(
        "sector",
        F.concat(
            null_to_empty("display_name"), F.lit(" ("), "sector", F.lit(")")
        ).alias("label"),
        "home_lat",
        "home_lon",
    )
    return (
        distinct_reps(rows)
        .join(get_sector_listings(sectors), "rep_id", "left")
        .withColumn("sector", F.coalesce("sector", "rep_id"))
        .join(homes, "sector", "left")
        .select(
            "rep_id",
            "sector",
            F.coalesce("label", "sector").alias("label"),
            F.isnotnull("label").alias("has_home"),
            F.coalesce("home_lat", F.lit(default_home[0])).alias("home_lat"),
            F.coalesce("home_lon", F.lit(default_home[1])).alias("home_lon"),
        )
    )


def with_home(rows: DataFrame, homes: DataFrame) -> DataFrame:
    """Add `home_lat` and `home_lon` from a table with one home per rep."""
    return lookup(rows, homes.select("rep_id", "home_lat", "home_lon"), "rep_id")


def check_lookups(rep_directory: DataFrame, sectors: DataFrame) -> DataFrame:
    """Validate the manual lookups against the rep directory, returning one row per rep and problem."""
    has_multiple_listings = F.col("listing_count") > 1
    problems = matching_condition_names(
        no_region=F.isnull("region"),
        no_digest=F.isnull(F.get("digests", 0)),
        not_listed=F.isnull("listed_in"),
        listed_twice=has_multiple_listings,
        other_sector=has_multiple_listings
        | (F.col("listed_in") != F.col("sector_key")),
        no_home=~F.col("has_home"),
    )
    return (
        rep_directory.join(collect_sector_digests(sectors), "sector_key", "left")
        .join(
            get_sector_listings(sectors).withColumnRenamed("sector", "listed_in"),
            "rep_id",
            "left",
        )
        .join(
            resolve_rep_homes(rep_directory, sectors).select("rep_id", "has_home"),
            "rep_id",
        )
        .select("rep_id", F.explode(problems).alias("problem"), "sector")
    )


def build_revenue_rollup(portfolio: DataFrame, sectors: DataFrame) -> DataFrame:
    """Roll up revenue and customer counts by class to 'rep', 'sector', 'region' and 'total' levels."""
    sales_class = F.col("sales_class")
    class_conditions = {
        f"class_{name.lower()}": sales_class == name for name in SALES_CLASSES
    }
    class_conditions["class_other"] = ~sales_class.isin(*SALES_CLASSES)
    rep_totals = summarise_owners(
        portfolio,
        *[
            F.count_if(condition).alias(name)
            for name, condition in class_conditions.items()
        ],
        money_sum("revenue_12m").alias("revenue_12m"),
    )
    hierarchy = ["region", "sector_key", "rep_id"]
    count_columns = ["customer_count", *class_conditions]
    levels = F.lit(["rep", "sector", "region", "total"])
    return (
        with_region(rep_totals, sectors)
        .fillna("", "region")
        .rollup(*hierarchy)
        .agg(
            F.get(levels, F.bit_count(F.grouping_id())).alias("level"),
            *[F.sum(name).alias(name) for name in count_columns],
            money_sum("revenue_12m").alias("revenue_12m"),
        )
        .select(
            "level",
            *[null_to_empty(name).alias(name) for name in hierarchy],
            *count_columns,
            "revenue_12m",
            monthly_mean("revenue_12m").alias("avg_monthly_revenue"),
        )
    )


def get_listed_homes(sectors: DataFrame) -> DataFrame:
    """Resolve homes for all rep and sector codes in `sectors`, keeping those with a configured home."""
    codes = F.array_append(F.coalesce("rep_ids", F.array()), F.col("sector"))
    return resolve_rep_homes(
        sectors.select(F.explode(codes).alias("rep_id")), sectors
    ).filter("has_home")
