"""Load input tables from the supported data sources."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from almoner.runtime.staging import run_concurrently
from almoner.sources.schemas import METADATA_COLUMNS, SCHEMAS, conform_to_schema


class TableProvider(Protocol):
    """Interface for loading an input table by its logical name in this library."""

    def load(self, spark: SparkSession, name: str) -> DataFrame: ...


Source = str | os.PathLike | Mapping[str, DataFrame] | TableProvider
"""A directory of ``<name>.parquet`` tables, a mapping of table names to DataFrames, a catalog or a database."""


@dataclass(frozen=True)
class Catalog:
    """Tables in one Spark catalog namespace. ``table_names`` maps logical names to catalog names where they differ."""

    namespace: str
    table_names: Mapping[str, str] = field(default_factory=dict)

    def load(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.table(f"{self.namespace}.{self.table_names.get(name, name)}")


def load_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Load a table from ``source`` without schema validation."""
    if isinstance(source, (str, os.PathLike)):
        return spark.read.parquet(f"{source}/{name}.parquet")
    if isinstance(source, Mapping):
        return source[name]
    return source.load(spark, name)


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Load an input table and validate it against its declared schema, without scanning any rows."""
    return conform_to_schema(
        load_table(spark, source, name),
        SCHEMAS[name],
        name,
        optional=METADATA_COLUMNS.get(name, ()),
    )


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Return several input tables in the requested order, listing their files concurrently."""
    return run_concurrently(
        spark, [partial(read_table, spark, source, name) for name in names]
    )
