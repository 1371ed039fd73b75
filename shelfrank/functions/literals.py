"""Helpers for converting small Python values to literal columns."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, Row
from pyspark.sql.functions import from_json, get, lit
from pyspark.sql.types import StructType


def literal_array_lookup(
    values: Iterable[float], index: Column | str, element_type: str = "bigint"
) -> Column:
    """Return ``values[index]``. The values are passed as one JSON string that Spark constant-folds to an array."""
    array = from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
    return get(array, index)


def row_to_literals(row: Row, schema: StructType) -> list[Column]:
    """Convert a collected row to literal columns with the names and types in ``schema``."""
    return [lit(row[f.name]).cast(f.dataType).alias(f.name) for f in schema]
