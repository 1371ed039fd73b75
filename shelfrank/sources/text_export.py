"""Lossless, append-only CSV export.

Line breaks inside values are percent-encoded, so each record is one line and large files stay
splittable. Encoding also reserves ``%NULL`` as a null marker, distinct from "" and the string "NULL".
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, replace
from pyspark.sql.types import StringType, StructType

# The percent sign must be encoded first and decoded last.
_ESCAPES = (
    ("%", "%25"),
    ("\n", "%0A"),
    ("\r", "%0D"),
    ("\0", "%00"),
    ("\ufeff", "%EF%BB%BF"),
)
_FORMAT = {
    "header": True,
    "quoteAll": True,
    "escape": '"',
    "nullValue": "%NULL",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def append_export(df: DataFrame, path: str) -> None:
    """Append ``df`` to the export as new CSV files, each with a header."""
    _replace_in_string_columns(df, _ESCAPES).write.options(**_FORMAT).csv(
        path, mode="append"
    )


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the full export and decode escaped strings to their original values."""
    df = spark.read.schema(schema).options(**_FORMAT).csv(path, mode="FAILFAST")
    return _replace_in_string_columns(
        df, [(encoded, char) for char, encoded in reversed(_ESCAPES)]
    )


def _replace_in_string_columns(
    df: DataFrame, replacements: Iterable[tuple[str, str]]
) -> DataFrame:
    string_cols = {
        f.name: df[f.name] for f in df.schema if isinstance(f.dataType, StringType)
    }
    for old, new in replacements:
        string_cols = {
            name: replace(col, lit(old), lit(new)) for name, col in string_cols.items()
        }
    return df.withColumns(string_cols)
