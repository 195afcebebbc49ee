"""Handle ERP conventions: padded text, soft deletes, branches and duplicate master records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from fieldbook.functions.dates import compact_date
from fieldbook.functions.text import null_to_empty
from fieldbook.operators.skew import first_per_group, lookup
from fieldbook.rules import CUSTOMER_KEY_COLUMNS, MAIN_BRANCH, SHARED_BRANCH

# Key columns that must be non-null. For a master table, they also form the business key.
ORDER_KEY_COLUMNS = {
    "order_headers": ["order_id", *CUSTOMER_KEY_COLUMNS],
    "order_items": ["order_id"],
}
MASTER_KEY_COLUMNS = {
    "customers": CUSTOMER_KEY_COLUMNS,
    "reps": ["rep_id"],
    "products": ["product_id"],
}

# The metadata key that marks a column as already trimmed.
TRIMMED = "trimmed"


def trim_text(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from every string column.

    Columns marked as `TRIMMED` are skipped so that Spark preserves their bucketing information.
    """

    def trim_expr(field: StructField) -> str:
        needs_trim = field.dataType == StringType() and TRIMMED not in field.metadata
        return f"trim({field.name}) AS {field.name}" if needs_trim else field.name

    return df.selectExpr(*map(trim_expr, df.schema))


def drop_deleted_rows(df: DataFrame) -> DataFrame:
    """Keep the rows whose delete flag is blank. A null flag counts as deleted."""
    return df.filter("trim(deleted) = ''")


def filter_branch(df: DataFrame, branch: str) -> DataFrame:
    """Keep one branch's rows. The looser `contains` filter comes first for predicate pushdown."""
    branch_code = F.lit(branch)
    return df.filter(F.contains("branch", branch_code)).filter(
        F.trim("branch") == branch_code
    )


def filter_usable_rows(df: DataFrame, table: str) -> DataFrame:
    """Return the trimmed, non-deleted rows in an ERP table's branch that have no null keys."""
    branch, key_columns = _get_branch_and_keys(table)
    complete_rows = df.filter(" AND ".join(f"{key} IS NOT NULL" for key in key_columns))
    return trim_text(
        filter_branch(drop_deleted_rows(complete_rows), branch).drop(
            "branch", "deleted"
        )
    )


def is_usable(table: str) -> Column:
    """Return the `filter_usable_rows` predicate, for callers that also need the rejected rows."""
    branch, key_columns = _get_branch_and_keys(table)
    has_keys = F.expr(" AND ".join(f"{key} IS NOT NULL" for key in key_columns))
    return has_keys & (F.trim("deleted") == "") & (F.trim("branch") == branch)


def get_latest_records(df: DataFrame, table: str) -> DataFrame:
    """Deduplicate a master table by key, keeping the usable row with the highest record number."""
    return first_per_group(
        filter_usable_rows(df, table), MASTER_KEY_COLUMNS[table], [F.desc("rec_no")]
    )


def classify_rows(df: DataFrame, table: str) -> DataFrame:
    """Return every row of an ERP table, trimmed and typed, with a validation `status`.

    The status is the first match among 'deleted', 'other_branch', 'invalid' and 'superseded',
    otherwise 'kept'. Invalid rows also get a `reason`.
    """
    branch, key_columns = _get_branch_and_keys(table)
    errors = [F.when(F.isnull(key), f"{key} is null") for key in key_columns]
    typed_columns: dict[str, Column] = {}
    if "order_date" in df.columns:
        typed_columns["order_date"] = compact_date("order_date")
        message = F.format_string(
            "order_date '%s' is not a date", null_to_empty("order_date")
        )
        errors.append(F.when(typed_columns["order_date"].isNull(), message))
    first_error = F.coalesce(*errors)
    status = (
        F.when(~F.col("deleted").eqNullSafe(""), "deleted")
        .when(~F.col("branch").eqNullSafe(branch), "other_branch")
        .when(first_error.isNotNull(), "invalid")
        .otherwise("kept")
    )
    classified = (
        trim_text(df)
        .withColumn("status", status)
        .withColumns(
            {
                "reason": F.when(F.col("status") == "invalid", first_error),
                **typed_columns,
            }
        )
    )
    return (
        _mark_superseded(classified, key_columns)
        if table in MASTER_KEY_COLUMNS
        else classified
    )


def _mark_superseded(df: DataFrame, key_columns: list[str]) -> DataFrame:
    is_kept = F.col("status") == "kept"
    latest_rec_nos = (
        df.filter(is_kept).groupBy(*key_columns).agg(F.max("rec_no").alias("newest"))
    )
    is_superseded = is_kept & (F.col("rec_no") < F.col("newest"))
    return (
        lookup(df, latest_rec_nos, key_columns)
        .withColumn(
            "status", F.when(is_superseded, "superseded").otherwise(F.col("status"))
        )
        .select(*df.columns)
    )


def _get_branch_and_keys(table: str) -> tuple[str, list[str]]:
    if table in ORDER_KEY_COLUMNS:
        return MAIN_BRANCH, ORDER_KEY_COLUMNS[table]
    return SHARED_BRANCH, MASTER_KEY_COLUMNS[table]
