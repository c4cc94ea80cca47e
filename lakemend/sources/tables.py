"""A folder of named Parquet tables, and scans of a stored target table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from ..spec import Protection, TableSpec, load_protection, load_specs


class TableFolder:
    """Tables stored as ``<root>/<name>.parquet`` (the layout of a landing zone export).

    Production jobs can pass DataFrames from any catalog instead; this class only names
    where each input lives.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    @property
    def feed(self) -> DataFrame:
        return self.table("change_feed")

    @property
    def contact_base(self) -> DataFrame:
        return self.table("contact_base")

    @property
    def dead_letters(self) -> DataFrame:
        return self.table("dead_letters")

    @property
    def bulk_lines(self) -> DataFrame:
        return self.table("bulk_lines")

    @property
    def bulk_fields(self) -> DataFrame:
        return self.table("bulk_fields")

    @cached_property
    def specs(self) -> dict[str, TableSpec]:
        return load_specs(self.table("table_specs"), self.table("table_partitions"))

    @cached_property
    def protection(self) -> dict[tuple[str, str], Protection]:
        return load_protection(self.table("protect_keys"))

    def keys_for(self, table_name: str) -> tuple[Protection | None, Protection | None]:
        """(source, target) protection of a table; None where none is configured."""
        return self.protection.get(("source", table_name)), self.protection.get(("target", table_name))


def scan_table(table: DataFrame, where: Column | str | None = None) -> DataFrame:
    """All columns of the stored rows that satisfy ``where``.

    The filter is a plain Catalyst predicate, so on a Parquet or catalog table it reaches the
    scan as pushed filters and partition pruning.
    """
    return table if where is None else table.where(where)
