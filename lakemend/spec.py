"""Target-table specs: schema, key and partition fields, and column-protection settings.

A spec is configuration: a few dozen rows per table, read once on the driver when a job
starts, the way a job reads its catalog entry. The rows themselves come from DataFrames,
so the same code works with any catalog or config table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .functions.cipher import derive_key


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    data_type: str
    required: bool = False
    protected: bool = False


@dataclass(frozen=True)
class PartitionField:
    name: str
    source_column: str
    transform: str


@dataclass(frozen=True)
class TableSpec:
    """Schema (in column order), upsert key and partition fields of one target table."""

    name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...]
    partitions: tuple[PartitionField, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def protected(self) -> list[str]:
        return [c.name for c in self.columns if c.protected]

    def type_of(self, name: str) -> str:
        for c in self.columns:
            if c.name == name:
                return c.data_type
        raise KeyError(name)

    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.data_type}" for c in self.columns)


@dataclass(frozen=True)
class Protection:
    """Passphrase-derived AES key and the protected field list of one side of a table."""

    key: bytes
    fields: tuple[str, ...] = field(default_factory=tuple)


def derive_equality_keys(table_specs: DataFrame, table_partitions: DataFrame) -> DataFrame:
    """Upsert key of each table: its required columns in column order, then its partition
    fields in field order whose name starts neither with ``shard`` nor with the name of the
    last required column (case-sensitive). Names already in the key are not repeated. A table
    without required columns has an empty key, and a table with an empty key fails the query. Columns: table_name, key_pos (from 1), column_name.
    """
    cols = table_specs.dropDuplicates(["table_name", "column_pos"])
    required = cols.filter(F.col("required")).select(
        "table_name", F.lit(0).alias("grp"), F.col("column_pos").alias("pos"), "column_name"
    )
    last_required = cols.filter(F.col("required")).groupBy("table_name").agg(
        F.max_by("column_name", "column_pos").alias("last_required")
    )
    parts = (
        table_partitions.dropDuplicates(["table_name", "field_pos"])
        .join(last_required, "table_name")
        .filter(~F.col("field_name").startswith("shard"))
        .filter(~F.col("field_name").startswith(F.col("last_required")))
        .select("table_name", F.lit(1).alias("grp"), F.col("field_pos").alias("pos"), F.col("field_name").alias("column_name"))
    )
    ordered = Window.partitionBy("table_name", "column_name").orderBy("grp", "pos")
    candidates = (
        required.unionByName(parts)
        .withColumn("_first", F.row_number().over(ordered) == 1)
        .filter("_first")
    )
    keys = candidates.withColumn(
        "key_pos", F.row_number().over(Window.partitionBy("table_name").orderBy("grp", "pos")).cast("int")
    ).select("table_name", "key_pos", "column_name")
    tables = cols.select("table_name").distinct()
    checked = tables.join(keys, "table_name", "left").select(
        "table_name",
        F.when(F.col("key_pos").isNull(), F.raise_error(F.concat(F.lit("empty upsert key for table "), F.col("table_name"))))
        .otherwise(F.col("key_pos"))
        .cast("int")
        .alias("key_pos"),
        "column_name",
    )
    return checked


def load_specs(table_specs: DataFrame, table_partitions: DataFrame) -> dict[str, TableSpec]:
    """Read the config tables into one :class:`TableSpec` per table."""
    col_rows = table_specs.dropDuplicates(["table_name", "column_pos"]).collect()
    part_rows = table_partitions.dropDuplicates(["table_name", "field_pos"]).collect()
    key_rows = derive_equality_keys(table_specs, table_partitions).collect()
    specs: dict[str, TableSpec] = {}
    for name in sorted({r["table_name"] for r in col_rows}):
        columns = tuple(
            ColumnSpec(r["column_name"], r["data_type"], bool(r["required"]), bool(r["protected"]))
            for r in sorted((r for r in col_rows if r["table_name"] == name), key=lambda r: r["column_pos"])
        )
        key = tuple(r["column_name"] for r in sorted((r for r in key_rows if r["table_name"] == name), key=lambda r: r["key_pos"]))
        parts = tuple(
            PartitionField(r["field_name"], r["source_column"], r["transform"])
            for r in sorted((r for r in part_rows if r["table_name"] == name), key=lambda r: r["field_pos"])
        )
        specs[name] = TableSpec(name, columns, key, parts)
    return specs


def load_protection(protect_keys: DataFrame) -> dict[tuple[str, str], Protection]:
    """``(side, table_name)`` → :class:`Protection` from the protect-keys config table."""
    out: dict[tuple[str, str], Protection] = {}
    for r in protect_keys.dropDuplicates(["side", "table_name"]).collect():
        fields = tuple(f.strip() for f in (r["fields"] or "").split(";") if f.strip())
        out[(r["side"], r["table_name"])] = Protection(derive_key(r["passphrase"], r["key_mode"]), fields)
    return out
