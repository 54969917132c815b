"""Classes for declaring a table's columns, primary key and constraints."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

# Column identifying a row's source file, added by readers on request.
STORED_IN = "stored_in"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints."""

    name: str
    type: DataType
    required: bool = False
    max_bytes: int | None = None
    minimum: int | None = None
    maximum: int | None = None
    parent: Table | None = None
    defaults_to_clock: bool = False
    set_by_store: bool = False

    @property
    def sql_type(self) -> str:
        return self.type.simpleString()


@dataclass(frozen=True)
class Table:
    """A named schema.

    `first_id` is the first surrogate key of a table with generated IDs. `dated_by` is the date or timestamp
    column the warehouse uses to partition the table. Within a day, or when there is no date column, rows may be
    `clustered_by` an ID. Each file then holds an ID range, enabling file skipping for selective reads and updates.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    first_id: int | None = None
    dated_by: str | None = None
    clustered_by: str | None = None

    @classmethod
    def like(cls, name: str, df: DataFrame) -> Table:
        """Create a table definition from the schema of `df`, with no key or constraints."""
        return cls(
            name, tuple(Field(column.name, column.dataType) for column in df.schema)
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def id_column(self) -> str:
        """The primary key column. Requires a single-column key."""
        (column,) = self.key
        return column

    @property
    def sent_fields(self) -> list[Field]:
        """The fields supplied by the input rather than set by the warehouse."""
        return [field for field in self.fields if not field.set_by_store]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that the optimizer can prune from joins and unions."""
        null_exprs = [
            f"CAST(NULL AS {field.sql_type}) AS {field.name}" for field in self.fields
        ]
        return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


TableReader = Callable[[Table], DataFrame]
