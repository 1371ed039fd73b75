"""Read invoice lines from a folder of ``.xlsx`` workbooks, decoding each file on an executor.

Workbooks are not splittable, but the format limits a sheet to about a million rows, which bounds
the work per task. Python only extracts cell values as strings; Spark casts them.
"""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, floor, when
from pyspark.sql.pandas.types import from_arrow_schema

from shelfrank.functions.numbers import parse_integer
from shelfrank.sources.files import file_name, list_input_files
from shelfrank.storage.scratch import materialize

# Column headers to look for in row 1 of the first sheet.
HEADERS = ("CustomerID", "StockCode", "Description", "Quantity")

_CELL_TYPE = pa.struct({"text": pa.string(), "is_number": pa.bool_()})
_ROW_SCHEMA = pa.schema(
    {"uri": pa.string(), "is_readable": pa.bool_(), "row": pa.int32()}
    | dict.fromkeys(HEADERS, _CELL_TYPE)
)
# Exceptions raised when decoding a truncated, corrupt, encrypted or non-XLSX file.
_DECODE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


class Workbooks(NamedTuple):
    lines: DataFrame
    """``file_name``, ``sheet_row``, ``customerid``, ``stockcode``, ``description``, ``quantity``."""
    unreadable: DataFrame
    """The ``file_name`` of each file that failed to decode. These files contribute no lines."""


def read_workbooks(
    spark: SparkSession, path: str, file_pattern: str = "*"
) -> Workbooks:
    """Read the first sheet of every workbook in ``path``, matching columns by header."""
    files = spark.read.format("binaryFile").load(path, pathGlobFilter=file_pattern)
    contents = files.select(col("_metadata.file_path").alias("uri"), "content")
    decoded = materialize(
        contents.mapInArrow(_decode_files, from_arrow_schema(_ROW_SCHEMA))
    )

    stock_code = col("StockCode.text")
    numeric_code = floor(stock_code.try_cast("decimal(38, 6)")).cast("string")
    lines = decoded.where(col("row").isNotNull()).select(
        file_name("uri").alias("file_name"),
        col("row").alias("sheet_row"),
        parse_integer("CustomerID.text").alias("customerid"),
        coalesce(when(col("StockCode.is_number"), numeric_code), stock_code).alias(
            "stockcode"
        ),
        col("Description.text").alias("description"),
        parse_integer("Quantity.text").alias("quantity"),
    )
    file_statuses = decoded.where(col("row").isNull()).select(
        file_name("uri").alias("file_name"), "is_readable"
    )
    unreadable = file_statuses.where(~col("is_readable")).select("file_name")
    return Workbooks(lines, _with_empty_files(unreadable, file_statuses, files))


def _with_empty_files(
    unreadable: DataFrame, file_statuses: DataFrame, files: DataFrame
) -> DataFrame:
    """Add zero-byte files to ``unreadable`` from the file listing, since Spark runs no task for them."""
    listed_files = list_input_files(files).select(file_name("uri").alias("file_name"))
    return unreadable.union(listed_files.join(file_statuses, "file_name", "left_anti"))


def _decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per file: a status record with a null ``row``, then the data rows if fully decoded."""
    for batch in batches:
        for uri, content in zip(batch["uri"].to_pylist(), batch["content"]):
            try:
                rows = [{"is_readable": True}, *_parse_data_rows(content.as_py())]
            except _DECODE_ERRORS:
                rows = [{"is_readable": False}]
            yield pa.RecordBatch.from_pylist(
                [{"uri": uri, **row} for row in rows], _ROW_SCHEMA
            )


def _parse_data_rows(content: bytes) -> Iterator[dict]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_path, shared_strings = _find_first_sheet(archive)
        headers: dict[int, str] = {}
        row_number = 0
        for _, row in ElementTree.iterparse(archive.open(sheet_path)):
            if not row.tag.endswith("}row"):
                continue
            row_number = int(row.get("r", row_number + 1))
            cells = dict(_parse_cells(row, shared_strings))
            row.clear()
            if row_number == 1:
                headers = {
                    column: text
                    for column, (text, _) in cells.items()
                    if text in HEADERS
                }
            elif cells:
                # For duplicate headers, the leftmost column takes precedence.
                yield {"row": row_number} | {
                    header: cells.get(column)
                    for column, header in reversed(headers.items())
                }


def _find_first_sheet(archive: zipfile.ZipFile) -> tuple[str, list[str]]:
    """Return the first sheet's path in the archive and the workbook's shared strings."""

    def parse_xml(member: str) -> ElementTree.Element:
        return ElementTree.fromstring(archive.read(member))

    members_by_id, shared_strings = {}, []
    for relationship in parse_xml("xl/_rels/workbook.xml.rels"):
        member = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        members_by_id[relationship.attrib["Id"]] = member
        if relationship.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _extract_text(entry) for entry in parse_xml(member).iterfind("{*}si")
            ]
    first_sheet = parse_xml("xl/workbook.xml").findall("{*}sheets/{*}sheet")[0]
    relationship_ids = [
        value for name, value in first_sheet.attrib.items() if name.endswith("}id")
    ]
    return members_by_id[relationship_ids[0]], shared_strings


def _parse_cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> Iterator[tuple[int, tuple]]:
    """Yield ``(column_number, (text, is_number))`` for each cell in ``row``."""
    column_number = 0
    for cell in row.iterfind("{*}c"):
        letters = cell.get("r", "").rstrip("0123456789")
        column_number = _parse_column_number(letters) if letters else column_number + 1
        cell_type = cell.get("t", "n")
        value = cell.findtext("{*}v")
        if cell_type == "inlineStr":
            value = "".join(_extract_text(inline) for inline in cell.iterfind("{*}is"))
        elif cell_type == "s" and value is not None:
            value = shared_strings[int(value)]
        elif cell_type == "b" and value is not None:
            value = "TRUE" if value == "1" else "FALSE"
        yield column_number, (value, cell_type == "n")


def _parse_column_number(letters: str) -> int:
    return sum(
        (ord(letter) - 64) * 26**position
        for position, letter in enumerate(reversed(letters))
    )


def _extract_text(element: ElementTree.Element) -> str:
    """Return the plain text or concatenated rich-text runs, excluding phonetic hints."""
    return "".join(
        part.text or ""
        for part in element.findall("{*}t") + element.findall("{*}r/{*}t")
    )
