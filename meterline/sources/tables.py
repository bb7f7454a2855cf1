"""Loading the input tables from a folder of Parquet files, one per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meterline.session import scratch_path
from meterline.sources.schemas import DECLARED


class SchemaMismatch(ValueError):
    """A source file does not carry the declared column types."""


def _strip_nullability(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType), True)
                             for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_strip_nullability(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(_strip_nullability(dtype.keyType), _strip_nullability(dtype.valueType), True)
    return dtype


def check_schema(df: DataFrame, declared: T.StructType, name: str = "table") -> DataFrame:
    """Fail unless every declared column is present with exactly its type.

    Extra columns are dropped and declared columns come back in declared
    order.  Only the file footers are read, so the check costs no job.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif _strip_nullability(actual[field.name]) != _strip_nullability(field.dataType):
            problems.append(f"{field.name}: {actual[field.name].simpleString()} is not "
                            f"{field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[field.name for field in declared.fields])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` and enforce its declared schema.

    ``catalog:<schema>`` as the folder reads the catalog table ``<schema>.<name>``."""
    schema = folder.removeprefix("catalog:")
    df = spark.table(f"{schema}.{name}") if schema != folder else spark.read.parquet(table_path(folder, name))
    declared = DECLARED.get(name)
    return check_schema(df, declared, name) if declared is not None else df


# Tables that the catalog keeps partitioned, and by what.
CATALOG_PARTITIONS = {"billing_usage": "usage_date"}


def store_in_catalog(spark: SparkSession, folder: str, names: list[str], schema: str | None = None) -> str:
    """Copy tables of ``folder`` into a catalog schema, which is created if it is
    missing, and return its name.  A new schema's files lie in the shared scratch
    folder if no ``schema`` is given; a table that exists already is an error."""
    if schema is None:
        path = scratch_path(spark, "catalog")
        schema = "meterline_" + path.rsplit("-", 1)[-1]
        spark.sql(f"create schema {schema} location '{path}'")
    else:
        spark.sql(f"create schema if not exists {schema}")
    for name in names:
        rows, day = read_table(spark, folder, name), CATALOG_PARTITIONS.get(name)
        if day:
            rows.hint("rebalance", day).write.partitionBy(day).saveAsTable(f"{schema}.{name}")
        else:
            rows.write.saveAsTable(f"{schema}.{name}")
    return schema


class Tables:
    """Lazy accessors for the seven input tables of one dataset folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    @property
    def usage(self) -> DataFrame:
        return self.get("billing_usage")

    @property
    def history(self) -> DataFrame:
        return self.get("query_history")

    @property
    def warehouses(self) -> DataFrame:
        return self.get("warehouses")

    @property
    def prices(self) -> DataFrame:
        return self.get("list_prices")

    @property
    def mapping(self) -> DataFrame:
        return self.get("tenant_key_mapping")

    @property
    def changes(self) -> DataFrame:
        return self.get("mapping_changes")

    @property
    def workspaces(self) -> DataFrame:
        return self.get("workspaces")
