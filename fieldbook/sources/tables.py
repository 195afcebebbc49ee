"""Read input tables from a Parquet folder or the ERP database."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from fieldbook.sources import files
from fieldbook.sources.schemas import ERP_SCHEMAS, LOOKUP_SCHEMAS, SCHEMAS, check_schema

type Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Database:
    """JDBC source configuration for the ERP database.

    `options` are Spark's JDBC options, such as url, user and password. `folder` holds the non-ERP
    tables. `relations` maps an ERP table to a view or aliased subquery that exposes the declared
    column names. Unmapped tables are read from the database table of the same name.
    """

    options: Mapping[str, str] = field(repr=False)
    folder: str
    relations: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16


type Source = str | Database | Tables


class LazyTables(Mapping[str, DataFrame]):
    """Tables that are opened on first access, so that a job requires only those it reads."""

    def __init__(self, read: Callable[[str], DataFrame]):
        self._read = cache(read)

    def __getitem__(self, table: str) -> DataFrame:
        return self._read(table)

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


def open_tables(spark: SparkSession, source: Source, *, check: bool = False) -> Tables:
    """Open tables from a folder of `<table>.parquet`, a `Database`, or a mapping of DataFrames.

    Spark reads columns missing from a Parquet file as null. With `check`, the stored schema is
    first validated against the declared one, at the cost of reading one file footer per table.
    """
    if isinstance(source, Mapping):
        return source

    def read_table(table: str) -> DataFrame:
        if not isinstance(source, Database):
            return read_folder_table(spark, source, table, check=check)
        if table in ERP_SCHEMAS:
            return read_database_table(spark, source, table)
        return read_folder_table(spark, source.folder, table, check=check)

    return LazyTables(read_table)


def read_folder_table(
    spark: SparkSession, folder: str, table: str, *, check: bool = False
) -> DataFrame:
    """Read a Parquet table from `folder` with its declared schema. Lookups fall back to JSON."""
    path = f"{folder}/{table}.parquet"
    if table in LOOKUP_SCHEMAS and not files.exists(spark, path):
        return read_lookup(spark, f"{folder}/{table}.json", table)
    if check:
        check_schema(table, spark.read.parquet(path).schema)
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_database_table(
    spark: SparkSession, database: Database, table: str
) -> DataFrame:
    """Read an ERP table over parallel JDBC connections, range-partitioned by `rec_no`."""
    relation = database.relations.get(table, table)
    options = {"fetchsize": "10000", **database.options}
    bounds_query = (
        f"SELECT MIN(rec_no) AS lowest, MAX(rec_no) AS highest FROM {relation}"
    )
    min_rec_no, max_rec_no = spark.read.load(
        format="jdbc", query=bounds_query, **options
    ).first()
    df = spark.read.load(
        format="jdbc",
        dbtable=relation,
        partitionColumn="rec_no",
        lowerBound=min_rec_no or 0,
        upperBound=(max_rec_no or 0) + 1,
        numPartitions=database.connections,
        **options,
    )
    check_schema(table, df.schema)
    return df.select(*SCHEMAS[table].names)


def read_lookup(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a manually maintained lookup table from a file containing a JSON array of records.

    A malformed record fails the read instead of being silently parsed as nulls.
    """
    return spark.read.json(path, LOOKUP_SCHEMAS[table], multiLine=True, mode="FAILFAST")
