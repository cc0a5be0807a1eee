"""The versioned schema contract of a source table.

A contract is a small, fixed piece of metadata (one entry per source column),
so it is read once on the driver and turned into Column expressions that run on
the executors.  It names the domain marker that prefixes every fingerprint, the
column order and the hash class of each column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType, StringType, StructField, StructType

HASH_CLASSES = ("string", "integer", "decimal", "datetime")

# The eight attributes that describe a column, in their conventional order.
METADATA_ATTRIBUTES = (
    "ordinal_position",
    "column_name",
    "data_type",
    "character_maximum_length",
    "numeric_precision",
    "numeric_scale",
    "datetime_precision",
    "is_nullable",
)


class SchemaDriftError(RuntimeError):
    """Raised when an observed source schema differs from the contract."""


@dataclass(frozen=True)
class ContractColumn:
    ordinal_position: int
    name: str
    data_type: str
    character_maximum_length: int | None
    numeric_precision: int | None
    numeric_scale: int | None
    datetime_precision: int | None
    is_nullable: bool
    hash_class: str
    is_watermark: bool

    def spark_type(self) -> DataType:
        """Spark type that holds the column; datetimes stay text until they are hashed."""
        if self.hash_class in ("string", "datetime"):
            return StringType()
        if self.hash_class == "integer":
            return IntegerType()
        if self.hash_class == "decimal":
            return DecimalType(int(self.numeric_precision), int(self.numeric_scale))
        raise ValueError(f"unsupported hash class {self.hash_class!r}")


@dataclass(frozen=True)
class Contract:
    version: int
    domain_marker: str
    columns: tuple[ContractColumn, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def watermark(self) -> str:
        marks = [c.name for c in self.columns if c.is_watermark]
        if len(marks) != 1:
            raise ValueError("a contract needs exactly one watermark column")
        return marks[0]

    def of_class(self, hash_class: str) -> list[ContractColumn]:
        return [c for c in self.columns if c.hash_class == hash_class]

    def of_type(self, data_type: str) -> list[ContractColumn]:
        return [c for c in self.columns if c.data_type == data_type]

    def spark_schema(self) -> StructType:
        return StructType([StructField(c.name, c.spark_type(), True) for c in self.columns])

    def check_dataframe(self, df: DataFrame) -> None:
        """Raise SchemaDriftError unless ``df`` has exactly the contract columns, in order, with their types."""
        observed = [(f.name, f.dataType) for f in df.schema.fields]
        expected = [(c.name, c.spark_type()) for c in self.columns]
        if len(observed) != len(expected):
            raise SchemaDriftError(f"column count changed: expected {len(expected)}, observed {len(observed)}")
        for position, (obs, exp) in enumerate(zip(observed, expected), start=1):
            if obs[0] != exp[0]:
                raise SchemaDriftError(f"column order changed at position {position}")
            if obs[1] != exp[1]:
                raise SchemaDriftError(f"column type changed at position {position}")


def load_contract(contract_columns: DataFrame, version: int = 1) -> Contract:
    """Build the contract of ``version`` from a contract-columns table.

    The table holds one row per source column (a few dozen rows), so collecting
    it is bounded by the width of the source, not by its data.
    """
    rows = (
        contract_columns.where(F.col("contract_version") == version)
        .dropDuplicates(["contract_version", "ordinal_position"])
        .orderBy("ordinal_position")
        .collect()
    )
    if not rows:
        raise ValueError(f"no contract columns for version {version}")
    markers = {r["domain_marker"] for r in rows}
    if len(markers) != 1:
        raise ValueError("a contract version must have exactly one domain marker")
    columns = []
    for r in rows:
        if r["hash_class"] not in HASH_CLASSES:
            raise ValueError(f"unsupported hash class {r['hash_class']!r} for column {r['column_name']!r}")
        columns.append(
            ContractColumn(
                ordinal_position=int(r["ordinal_position"]),
                name=r["column_name"],
                data_type=r["data_type"],
                character_maximum_length=r["character_maximum_length"],
                numeric_precision=r["numeric_precision"],
                numeric_scale=r["numeric_scale"],
                datetime_precision=r["datetime_precision"],
                is_nullable=bool(r["is_nullable"]),
                hash_class=r["hash_class"],
                is_watermark=bool(r["is_watermark"]),
            )
        )
    positions = [c.ordinal_position for c in columns]
    if positions != list(range(1, len(columns) + 1)):
        raise ValueError("contract ordinal positions must run 1..n without gaps")
    return Contract(version=version, domain_marker=markers.pop(), columns=tuple(columns))
