"""Declared schemas and holding a table to one of them.

Schemas are declared as rows ``(schema_name, position, field_name,
type_name, nullable)``.  Type names are case-insensitive and must be one of
eight primitive names; ``nullable`` defaults to true.  Conformance matches
fields by name (never by position), converts each column to its declared
type, and fails the job on an unknown type, a missing column, a value that
does not convert, or a NULL in a field declared not nullable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The type names a schema may declare and the Spark type each one means.
TYPE_NAMES: dict[str, DataType] = {
    "string": StringType(),
    "integer": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}


def declared_schema(schema_fields: DataFrame) -> DataFrame:
    """Resolve type names and default nullability, flagging unusable schemas.

    ``data_type`` is the lower-cased type name when it is known, else NULL;
    ``valid`` is false for every field of a schema with any unknown type.
    """
    lowered = F.lower(F.col("type_name"))
    data_type = F.when(lowered.isin(list(TYPE_NAMES)), lowered)
    per_schema = Window.partitionBy("schema_name")
    resolved = schema_fields.select(
        "schema_name",
        "position",
        "field_name",
        data_type.alias("data_type"),
        F.coalesce(F.col("nullable"), F.lit(True)).alias("nullable"),
    )
    return resolved.withColumn(
        "valid", F.bool_and(F.col("data_type").isNotNull()).over(per_schema)
    )


def schema_struct(schema_fields: DataFrame, schema_name: str) -> StructType:
    """The ``StructType`` of one declared schema, fields in position order.

    A schema declaration is a handful of rows, so it is read to the driver.
    Raises ``ValueError`` for an unknown schema or type name.
    """
    rows = (
        schema_fields.where(F.col("schema_name") == schema_name)
        .select("position", "field_name", "type_name", "nullable")
        .distinct()
        .orderBy("position")
        .collect()
    )
    if not rows:
        raise ValueError(f"no declared schema named {schema_name!r}")
    fields = []
    for row in rows:
        type_name = row["type_name"].lower()
        if type_name not in TYPE_NAMES:
            raise ValueError(
                f"unsupported type {row['type_name']!r} for field {row['field_name']!r} "
                f"in schema {schema_name!r}"
            )
        nullable = True if row["nullable"] is None else bool(row["nullable"])
        fields.append(StructField(row["field_name"], TYPE_NAMES[type_name], nullable))
    return StructType(fields)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Keep, order and convert the declared fields of ``df`` by name.

    Conversion uses ``try_cast`` and raises on any non-NULL value that does
    not convert, so the outcome does not depend on the session's ANSI
    setting.  Non-nullable fields raise on NULL when the rows are computed.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"table lacks declared column(s): {', '.join(missing)}")
    columns = []
    for field in schema.fields:
        source = F.col(f"`{field.name}`")
        if df.schema[field.name].dataType == field.dataType:
            value = source
        else:
            converted = source.try_cast(field.dataType)
            value = F.when(
                source.isNotNull() & converted.isNull(),
                F.raise_error(
                    F.concat(
                        F.lit(f"value of {field.name} does not convert to "
                              f"{field.dataType.simpleString()}: "),
                        source.cast("string"),
                    )
                ),
            ).otherwise(converted)
        if not field.nullable:
            value = F.when(
                value.isNull(),
                F.raise_error(F.lit(f"NULL in non-nullable field {field.name}")),
            ).otherwise(value)
        columns.append(value.cast(field.dataType).alias(field.name))
    return df.select(*columns)
