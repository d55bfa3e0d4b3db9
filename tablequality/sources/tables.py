"""Declared schemas of the sensor-reading tables and a strict reader.

Every job reads its inputs through :func:`read_table`, which checks the stored
columns against the declared schema before selecting them in declared order.
A declared column that is missing from the files fails the read: Spark would
otherwise fill it with nulls and a quality score would silently drop to zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOCATION = T.StructType(
    [T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())]
)

_READING_FIELDS = [
    T.StructField("reading_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("pressure", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("firmware", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("location", LOCATION),
]

SCHEMAS: dict[str, T.StructType] = {
    "trusted_readings": T.StructType(list(_READING_FIELDS)),
    "incoming_readings": T.StructType(
        list(_READING_FIELDS) + [T.StructField("batch_id", T.LongType())]
    ),
    "devices": T.StructType(
        [
            T.StructField("registration_id", T.LongType()),
            T.StructField("device_id", T.LongType()),
            T.StructField("serial_no", T.StringType()),
            T.StructField("site", T.StringType()),
            T.StructField("model", T.StringType()),
            T.StructField("firmware", T.StringType()),
            T.StructField("installed_at", T.TimestampNTZType()),
            T.StructField("retired_at", T.TimestampNTZType()),
        ]
    ),
    "ingest_batches": T.StructType(
        [
            T.StructField("batch_id", T.LongType()),
            T.StructField("source_path", T.StringType()),
            T.StructField("loaded_at", T.TimestampNTZType()),
            T.StructField("declared_rows", T.LongType()),
            T.StructField("schema_version", T.IntegerType()),
            T.StructField("load_status", T.StringType()),
            T.StructField("attempt", T.IntegerType()),
        ]
    ),
    "injected_cells": T.StructType(
        [
            T.StructField("injection_id", T.LongType()),
            T.StructField("reading_id", T.LongType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("error_kind", T.StringType()),
            T.StructField("original_value", T.DoubleType()),
        ]
    ),
    "annotations": T.StructType(
        [
            T.StructField("annotation_id", T.LongType()),
            T.StructField("reading_id", T.LongType()),
            T.StructField("label", T.StringType()),
            T.StructField("annotator", T.StringType()),
            T.StructField("confidence", T.DoubleType()),
            T.StructField("annotated_at", T.TimestampNTZType()),
        ]
    ),
    "range_specs": T.StructType(
        [
            T.StructField("spec_id", T.LongType()),
            T.StructField("spec_set", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("low", T.DoubleType()),
            T.StructField("high", T.DoubleType()),
            T.StructField("inclusive", T.BooleanType()),
        ]
    ),
    "occurrence_specs": T.StructType(
        [
            T.StructField("spec_id", T.LongType()),
            T.StructField("spec_set", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("value", T.StringType()),
            T.StructField("proportion", T.DoubleType()),
        ]
    ),
}

# The measured numeric columns and the categorical columns of a reading.
MEASURED = ("temperature", "humidity", "pressure")
CATEGORICAL = ("site", "status", "firmware")


class SchemaMismatchError(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet file or folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the declared columns of ``df`` in declared order.

    Raises :class:`SchemaMismatchError` naming the first declared column that is
    absent or stored with a different type. Extra stored columns are dropped.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        if field.name not in stored:
            raise SchemaMismatchError(f"{table}: column {field.name!r} is missing")
        if stored[field.name].simpleString() != field.dataType.simpleString():
            raise SchemaMismatchError(
                f"{table}: column {field.name!r} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return df.select(*[df[f"`{f.name}`"] for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    return conform(df, SCHEMAS[name], name)
