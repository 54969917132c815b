"""A read-only export of the record tables and feeds: one `<table>.parquet` file or directory per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from haulbook.sources import schemas
from haulbook.sources.tables import Table


def read_parquet_with_schema(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read Parquet files using the declared schema of `table`."""
    return spark.read.schema(table.schema).parquet(path)


@dataclass(frozen=True)
class Snapshot:
    spark: SparkSession
    root: str

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return read_parquet_with_schema(self.spark, self.path(table), table)

    @property
    def sites(self) -> DataFrame:
        return self.read(schemas.MINE_SITE)

    @property
    def holidays(self) -> DataFrame:
        return self.read(schemas.PUBLIC_HOLIDAYS)

    @property
    def equipment(self) -> DataFrame:
        return self.read(schemas.EQUIPMENT)

    @property
    def crews(self) -> DataFrame:
        return self.read(schemas.CREW)

    @property
    def events(self) -> DataFrame:
        return self.read(schemas.EXTRACTION_EVENT)

    @property
    def samples(self) -> DataFrame:
        return self.read(schemas.LAB_SAMPLE)
