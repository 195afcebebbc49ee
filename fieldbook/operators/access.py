"""Row-level access control, sign-in authorization and deep link resolution.

Each rule has several alternative match conditions. Each condition is implemented as an equi-join,
which avoids comparing every request or viewer with every rep.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.text import normalized_digest
from fieldbook.operators.skew import explode_salts, first_per_group, lookup, salt
from fieldbook.operators.territory import collect_sector_digests

MANAGEMENT = "management"
REGIONAL = "regional"
REP = "rep"
SECTOR_LOGIN = "sector_login"
MANAGER_LOGIN = "manager_login"
LINK = "link"

# Salt buckets for manager scopes, which cover a region or all rows and would skew the join.
SCOPE_SALTS = 64


def apply_row_level_access(df: DataFrame, viewers: DataFrame) -> DataFrame:
    """Return each row once per `viewer_id` allowed to see it.

    `df` must have `rep_id` and `region` columns. Management sees all rows, regional viewers see
    their region and reps see their own rows.
    """
    scopes = {MANAGEMENT: F.lit(""), REGIONAL: F.col("region"), REP: F.col("rep_id")}
    scope_by_role = F.create_map(
        *[c for role in scopes for c in (F.lit(role), scopes[role])]
    )
    salt_count = F.when(F.col("role") == REP, 1).otherwise(SCOPE_SALTS)
    salted_rows = df.select(
        "*", F.explode(scope_by_role).alias("role", "scope")
    ).withColumn("salt", salt(salt_count, *df.columns))
    grants = viewers.select(
        "viewer_id",
        "role",
        F.try_element_at(scope_by_role, "role").alias("scope"),
        explode_salts(salt_count).alias("salt"),
    )
    return salted_rows.join(grants, ["role", "scope", "salt"]).select(
        "viewer_id", *df.columns
    )


def build_sign_in_attempts(requests: DataFrame) -> DataFrame:
    """Return deduplicated sign-in requests with the access code's `digest`, or null if missing.

    The code is hashed in the scan task, so the plaintext is never written to a shuffle file.
    """
    digest = F.when(F.col("access_code") != "", normalized_digest("access_code"))
    return (
        requests.filter(F.col("kind").isin(SECTOR_LOGIN, MANAGER_LOGIN))
        .select("request_id", "requested_at", "kind", "rep_id", digest.alias("digest"))
        .distinct()
    )


def get_viewers_by_digest(viewers: DataFrame) -> DataFrame:
    """Return one viewer per digest, keeping the lowest `viewer_id` if several share a digest."""
    deduplicated = first_per_group(
        viewers.filter(F.isnotnull("digest")), ["digest"], ["viewer_id"]
    )
    return deduplicated.select(
        "digest", "viewer_id", "role", F.col("region").alias("holder_region")
    )


def build_sector_access_rules(
    rep_directory: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Return the region and digests that grant sector access per rep from `build_rep_directory`."""
    return rep_directory.join(
        collect_sector_digests(sectors), "sector_key", "left"
    ).select("rep_id", "sector_key", "region", "digests")


def authorize_attempts(
    attempts: DataFrame, viewers_by_digest: DataFrame, access_rules: DataFrame
) -> DataFrame:
    """Return each attempt's `outcome`: the granted role, or 'empty', 'unknown_rep' or 'denied'."""
    joined = attempts.transform(lookup, viewers_by_digest, "digest").transform(
        lookup, access_rules, "rep_id"
    )
    is_manager = F.col("outcome").isin(MANAGEMENT, REGIONAL)
    return joined.withColumn("outcome", _access_outcome()).select(
        "request_id",
        "requested_at",
        "kind",
        "rep_id",
        "outcome",
        F.when(is_manager, F.col("viewer_id")).alias("viewer_id"),
    )


def _access_outcome() -> Column:
    role = F.col("role")
    manager_outcome = F.when(role.isin(MANAGEMENT, REGIONAL), role).otherwise("denied")
    sector_outcome = (
        F.when(F.isnull("sector_key"), "unknown_rep")
        .when(F.array_contains("digests", F.col("digest")), REP)
        .when(role == MANAGEMENT, role)
        .when((role == REGIONAL) & (F.col("holder_region") == F.col("region")), role)
        .otherwise("denied")
    )
    return (
        F.when(F.isnull("digest"), "empty")
        .when(F.col("kind") == MANAGER_LOGIN, manager_outcome)
        .otherwise(sector_outcome)
    )


def resolve_links(requests: DataFrame, homes: DataFrame) -> DataFrame:
    """Resolve each deep link to the lowest `rep_id` that matches by rep ID or by sector."""
    rep = F.struct("rep_id", "sector")
    reps_by_id = homes.filter(F.col("rep_id") != "").select(
        "rep_id", rep.alias("by_code")
    )
    reps_by_sector = (
        homes.filter(F.col("sector") != "")
        .groupBy(F.upper("sector").alias("wanted_sector"))
        .agg(F.min(rep).alias("by_sector"))
    )
    resolved = F.least("by_code", "by_sector")
    return (
        requests.filter(F.col("kind") == LINK)
        .select("request_id", "rep_id", F.upper("sector").alias("wanted_sector"))
        .distinct()
        .transform(lookup, reps_by_id, "rep_id")
        .transform(lookup, reps_by_sector, "wanted_sector")
        .select(
            "request_id",
            resolved["rep_id"].alias("resolved_rep_id"),
            resolved["sector"].alias("resolved_sector"),
        )
    )
