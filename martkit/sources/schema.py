"""Import-time schema declarations: ``"name type, name type, ..."`` to a ``StructType``.

Spark's own DDL parser needs a running session, so declared schemas would otherwise fail
to import in a process that has not started Spark yet.  Only the column types the
warehouse uses are accepted; every column is nullable.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_SIMPLE: dict[str, DataType] = {
    "bigint": LongType(),
    "string": StringType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "boolean": BooleanType(),
}
_DECIMAL = re.compile(r"decimal\((\d+),\s*(\d+)\)$")


def column_type(name: str) -> DataType:
    name = name.strip().lower()
    if name in _SIMPLE:
        return _SIMPLE[name]
    m = _DECIMAL.match(name)
    if m:
        return DecimalType(int(m.group(1)), int(m.group(2)))
    raise ValueError(f"unsupported column type {name!r}")


def schema(columns: str) -> StructType:
    """A nullable ``StructType`` from ``"name type, ..."`` (decimal types keep their comma)."""
    parts = re.split(r",(?![^()]*\))", columns)
    fields = []
    for part in parts:
        name, dtype = part.strip().split(None, 1)
        fields.append(StructField(name, column_type(dtype), True))
    return StructType(fields)
