"""Access to the shop tables as DataFrames.

``ShopTables`` is a small, immutable bundle of DataFrames keyed by table name.
Reading is lazy: a table is scanned only when a job touches it, and Catalyst
prunes columns and pushes filters into each Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from kirana.sources.schemas import IMPORT_SCHEMAS, SHOP_SCHEMAS
from kirana.sources.storage import stored_bytes


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of ``root`` with its declared schema (never inferred)."""
    schema = (SHOP_SCHEMAS | IMPORT_SCHEMAS)[name]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_bytes(spark: SparkSession, root: str) -> int:
    """Stored size of all shop tables in ``root``."""
    return sum(stored_bytes(spark, f"{root.rstrip('/')}/{name}.parquet") for name in SHOP_SCHEMAS | IMPORT_SCHEMAS)


class ShopTables:
    """The shop tables of one snapshot, read lazily and cached per name."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> ShopTables:
        return cls(spark, root=root)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> ShopTables:
        """Bundle DataFrames built in memory, e.g. small frames in tests."""
        return cls(spark, frames=frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                if name in SHOP_SCHEMAS:
                    self._frames[name] = self.spark.createDataFrame([], SHOP_SCHEMAS[name])
                else:
                    raise KeyError(name)
            else:
                self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SHOP_SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def replace(self, **frames: DataFrame) -> ShopTables:
        """A new bundle with some tables swapped for new versions."""
        merged = {name: self[name] for name in self._frames}
        merged.update(frames)
        out = ShopTables(self.spark, root=self.root, frames=merged)
        return out

    def names(self) -> Iterable[str]:
        return SHOP_SCHEMAS.keys()
