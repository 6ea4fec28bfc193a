"""Typed readers for the flights, airlines and airports tables.

Files are read with the merged schema of all of them and then conformed to the
declared schema: names match without regard to case, extra columns are
dropped, missing columns come back as typed NULLs, and values are cast to
the declared type. A value that does not fit (a fraction or an out-of-range
number in an integer column, text that is not a number in a numeric column)
fails the job through ``raise_error`` instead of silently turning NULL.

When a file column already has the declared type the conformed column is a
plain reference, so the projection adds no work and filters and column
pruning still reach the Parquet scan.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.schemas import SCHEMAS

#: Text that is a number: digits with at most a sign, a point and an exponent.
_NUMBER = r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*$"
_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1
_NUMERIC = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)


class SchemaError(ValueError):
    """The stored columns cannot be matched to the declared schema."""


def _fail(column: str, what: str, value: Column) -> Column:
    return F.raise_error(
        F.concat(F.lit(f"column {column}: {what}: "), value.cast("string"))
    )


def _text_number(c: Column) -> Column:
    """Text as a double; NULL unless all of it is a number (``12d`` isn't)."""
    return F.when(c.rlike(_NUMBER), c.try_cast("double"))


def _to_int(c: Column, src: T.DataType, name: str) -> Column:
    if isinstance(src, (T.ByteType, T.ShortType, T.IntegerType)):
        return c.cast("int")
    if isinstance(src, T.BooleanType):
        return c.cast("int")
    if isinstance(src, T.LongType) or (
        isinstance(src, T.DecimalType) and src.scale == 0
    ):
        return F.when(c.isNull(), F.lit(None).cast("int")).when(
            c.between(_INT_MIN, _INT_MAX), c.cast("int")
        ).otherwise(_fail(name, "outside the 32-bit range", c))
    if isinstance(src, T.StringType):
        num = _text_number(c)
        return (
            F.when(c.isNull(), F.lit(None).cast("int"))
            .when(num.isNull() | F.isnan(num), _fail(name, "not a number", c))
            .when(num != F.floor(num), _fail(name, "has a fraction", c))
            .when(~num.between(_INT_MIN, _INT_MAX), _fail(name, "outside the 32-bit range", c))
            .otherwise(num.cast("int"))
        )
    if isinstance(src, _NUMERIC):
        num = c.cast("double")
        return (
            F.when(c.isNull(), F.lit(None).cast("int"))
            .when(F.isnan(num), _fail(name, "not a number", c))
            .when(num != F.floor(num), _fail(name, "has a fraction", c))
            .when(~num.between(_INT_MIN, _INT_MAX), _fail(name, "outside the 32-bit range", c))
            .otherwise(num.cast("int"))
        )
    raise SchemaError(f"column {name}: cannot read {src.simpleString()} as int")


def _to_double(c: Column, src: T.DataType, name: str) -> Column:
    if isinstance(src, T.DoubleType):
        return c
    if isinstance(src, _NUMERIC):
        return c.cast("double")
    if isinstance(src, T.StringType):
        num = _text_number(c)
        return F.when(c.isNotNull() & num.isNull(), _fail(name, "not a number", c)).otherwise(num)
    raise SchemaError(f"column {name}: cannot read {src.simpleString()} as double")


def _coerce(c: Column, src: T.DataType, dst: T.DataType, name: str) -> Column:
    if src == dst:
        out = c
    elif isinstance(dst, T.IntegerType):
        out = _to_int(c, src, name)
    elif isinstance(dst, T.DoubleType):
        out = _to_double(c, src, name)
    elif isinstance(dst, T.StringType):
        out = c.cast("string")
    else:
        out = c.cast(dst)
    return out.alias(name)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: names matched ignoring case, types cast strictly."""
    stored: dict[str, T.StructField] = {}
    for field in df.schema.fields:
        key = field.name.lower()
        if key in stored:
            raise SchemaError(
                f"columns {stored[key].name!r} and {field.name!r} differ only by case"
            )
        stored[key] = field
    cols = []
    for field in schema.fields:
        src = stored.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif src.name == field.name and src.dataType == field.dataType:
            cols.append(F.col(f"`{src.name}`"))
        else:
            cols.append(_coerce(F.col(f"`{src.name}`"), src.dataType, field.dataType, field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet files at ``path`` and conform them to ``schema``.

    The columns of all files count: one that some files lack is NULL in their
    rows only. Where files store a column in different types, all of them are
    read with the declared types, whole numbers as 64-bit ones, and narrowed.
    """
    try:
        stored = spark.read.option("mergeSchema", True).parquet(path)
    except (PySparkException, Py4JJavaError) as exc:
        if "CANNOT_MERGE" not in str(exc):
            raise
        wide = [
            T.StructField(f.name, T.LongType() if f.dataType == T.IntegerType() else f.dataType)
            for f in schema.fields
        ]
        stored = spark.read.schema(T.StructType(wide)).parquet(path)
    return conform(stored, schema)


def missing_columns(spark: SparkSession, path: str, needed: Iterable[str]) -> list[str]:
    """The ``needed`` columns that no Parquet file at ``path`` stores.

    One file answers for most tables; others are looked at, one by one, only
    while a column is still missing.
    """
    table = spark.read.parquet(path)
    left = {c.lower() for c in needed} - {c.lower() for c in table.columns}
    for file in table.inputFiles() if left else ():
        left -= {c.lower() for c in spark.read.parquet(file).columns}
        if not left:
            break
    return [c for c in needed if c.lower() in left]


def read_flights(spark: SparkSession, path: str) -> DataFrame:
    """The flights fact as the declared 31-column typed table."""
    return read_table(spark, path, SCHEMAS["flights"])


def read_airlines(spark: SparkSession, path: str) -> DataFrame:
    """The airlines dimension as the declared two-column typed table."""
    return read_table(spark, path, SCHEMAS["airlines"])


def read_airports(spark: SparkSession, path: str) -> DataFrame:
    """The airports dimension as the declared seven-column typed table."""
    return read_table(spark, path, SCHEMAS["airports"])


class DataFolder:
    """A folder holding one Parquet dataset per table, named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return posixpath.join(self.root, f"{table}.parquet")

    def flights(self) -> DataFrame:
        return read_flights(self.spark, self.path("flights"))

    def airlines(self) -> DataFrame:
        return read_airlines(self.spark, self.path("airlines"))

    def airports(self) -> DataFrame:
        return read_airports(self.spark, self.path("airports"))


def run_load_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's flights as the declared 31-column typed table."""
    return DataFolder(spark, data_dir).flights()


def run_load_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's airlines as the declared two-column typed table."""
    return DataFolder(spark, data_dir).airlines()


def run_load_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's airports as the declared seven-column typed table."""
    return DataFolder(spark, data_dir).airports()


LOAD_FLIGHTS_SQL = "SELECT * FROM flights"
LOAD_AIRLINES_SQL = "SELECT iata_code, airline FROM airlines"
LOAD_AIRPORTS_SQL = (
    "SELECT iata_code, airport, city, state, country, latitude, longitude FROM airports"
)
