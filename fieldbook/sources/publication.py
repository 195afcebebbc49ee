"""Publish and read the JSON Lines datasets consumed by the planning tools."""

from collections.abc import Iterator, Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fieldbook.sources.route_documents import RouteDocuments, write_route_documents
from fieldbook.sources.versions import VersionedFolder

# Downstream consumers depend on the field names of the product entries.
DATASET_SCHEMAS = {
    "customers": """
        rep_id string, customer_id string, store_id string, customer_name string, city string,
        latitude string, longitude string, sales_class string, customer_type string, tax_id string,
        avg_monthly_revenue decimal(14,2), avg_mix decimal(8,1), revenue_12m decimal(18,2),
        order_count bigint, last_order string, last_visit string, visit_count bigint,
        generated_at string""",
    "reps": "rep_id string, rep_name string, sector string, generated_at string",
    "portfolio_summary": """
        customer_id string, store_id string, rep_id string, sector string,
        avg_monthly_revenue decimal(14,2), avg_mix decimal(8,1), revenue_12m decimal(18,2),
        order_count bigint, last_order string, generated_at string""",
    "product_profiles": """
        customer_key string,
        products array<struct<p: string, d: string, v: decimal(14,2), q: decimal(14,2)>>,
        generated_at string""",
    "service_times": "customer_key string, service_minutes bigint, generated_at string",
    "sheet_reps": "sheet string, rep_id string, visit_count bigint, own_visits bigint",
    "route_calendar": """
        rep_id string, route_date date, day_label string, stop_count bigint,
        monthly_revenue bigint""",
}
# The only dataset with unbounded record size. It is written and read in blocks.
ROUTE_PLANS = "route_plans"


class EmptyResultError(RuntimeError):
    """Raised when a result that would overwrite stored data is empty, which suggests bad input."""


def require_rows(df: DataFrame, description: str) -> DataFrame:
    """Return `df` unchanged, or raise `EmptyResultError` if it is empty."""
    if df.isEmpty():
        raise EmptyResultError(
            f"The {description} is empty; the stored data was left as it is"
        )
    return df


def monthly_dataset_name(dataset: str, month: date) -> str:
    """Return the name of a dataset's monthly partition. Each month is published independently."""
    return f"{dataset}-{month:%Y-%m}"


class Publication:
    """A snapshot of the datasets at `root`, taken on open and refreshed by its own commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = VersionedFolder(spark, root)
        self._version = self._folder.current()

    def __contains__(self, dataset: str) -> bool:
        return dataset in self._version.parts

    def __iter__(self) -> Iterator[str]:
        return iter(self._version.parts)

    @property
    def notes(self) -> Mapping[str, Any]:
        """Dataset metadata recorded by the publishing jobs."""
        return self._version.notes

    def folder(self, dataset: str) -> str:
        """Return the folder of a published dataset."""
        if dataset not in self:
            raise FileNotFoundError(
                f"No {dataset} dataset is published in {self._folder.root}"
            )
        return self._version.parts[dataset]

    def read(self, dataset: str) -> DataFrame:
        """Read a published dataset with its declared schema."""
        base_name = dataset.partition("-")[0]
        folder = self.folder(dataset)
        if base_name == ROUTE_PLANS:
            return RouteDocuments(self.spark, folder).blocks()
        return self.spark.read.json(folder, DATASET_SCHEMAS[base_name], mode="FAILFAST")

    def stage(self, datasets: Mapping[str, DataFrame]) -> dict[str, str]:
        """Write datasets to staging folders not yet visible to readers, and return the folders."""
        folders = {name: self._folder.new_folder(name) for name in datasets}
        for name, df in datasets.items():
            if name.partition("-")[0] == ROUTE_PLANS:
                write_route_documents(df, folders[name])
            else:
                df.write.json(folders[name], ignoreNullFields=False)
        return folders

    def commit(self, staged_folders: Mapping[str, str], **notes: Any) -> None:
        """Atomically commit the staged datasets, leaving other datasets unchanged."""
        self._folder.commit(
            self._version, {**self._version.parts, **staged_folders}, **notes
        )
        self._version = self._folder.current()

    def publish(self, datasets: Mapping[str, DataFrame], **notes: Any) -> None:
        """Stage the given datasets, then commit them atomically."""
        self.commit(self.stage(datasets), **notes)
