"""Tables with declared types, defaults and required columns, kept as one folder of new rows per load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystone.operators.dedup import pick_one
from keystone.sources.sinks import write_parquet


@dataclass(frozen=True)
class Field:
    """A column: its SQL type, what fills it if a load doesn't supply it, and whether it may be NULL."""

    name: str
    type: str
    default: Any = None
    required: bool = False


@dataclass(frozen=True)
class TypedTable:
    """A table at ``path`` whose rows are told apart by ``key``."""

    path: str
    fields: Sequence[Field]
    key: Sequence[str]

    @property
    def schema(self) -> str:
        return ", ".join(f"{f.name} {f.type}" for f in self.fields)

    def create(self, spark: SparkSession) -> None:
        """Store the table without rows; one that exists is left as it is."""
        write_parquet(spark.createDataFrame([], self.schema).coalesce(1), f"{self.path}/load=0", mode="ignore")

    def read(self, spark: SparkSession, but: int | None = None) -> DataFrame:
        """All rows, except those that load ``but`` added."""
        stored = spark.read.schema(f"{self.schema}, load INT").parquet(self.path)
        return (stored.where(F.col("load") != but) if but else stored).drop("load")

    def conform(self, rows: DataFrame, defaults: Mapping[str, Any] | None = None) -> DataFrame:
        """``rows`` with the table's columns and types, defaults in place of columns they lack.

        ``defaults`` go before the declared ones. Unknown columns raise a ValueError at once; a NULL in a
        required column fails the job that reads the rows.
        """
        unknown = set(rows.columns) - {f.name for f in self.fields}
        if unknown:
            raise ValueError(f"the table has no columns {sorted(unknown)}")
        filled = {f.name: F.lit(f.default) for f in self.fields} | {name: F.lit(x) for name, x in (defaults or {}).items()}

        def column(f: Field):
            value = (F.col(f.name) if f.name in rows.columns else filled[f.name]).cast(f.type)
            missing = F.raise_error(F.lit(f"{f.name} is required and may not be NULL")).cast(f.type)
            return (F.when(value.isNull(), missing).otherwise(value) if f.required else value).alias(f.name)

        return rows.select(*map(column, self.fields))

    def insert_absent(self, rows: DataFrame, load: int, defaults: Mapping[str, Any] | None = None) -> None:
        """Add the rows whose key no other load has brought; rows that are there stay unchanged.

        ``load`` is a positive number. Running one again replaces what it added by the same rows. A
        load with a NULL in a required column fails and leaves the table as it was.
        """
        if load < 1:
            raise ValueError("loads are numbered from 1")
        spark = rows.sparkSession
        checked = self.conform(rows, defaults)
        known = self.read(spark, but=load).select(*self.key)
        fresh = pick_one(checked.join(known, list(self.key), "left_anti"), self.key, [], columns=[f.name for f in self.fields])
        write_parquet(fresh, f"{self.path}/load={load}")
