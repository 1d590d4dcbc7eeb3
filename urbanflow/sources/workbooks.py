"""Sensor spreadsheet workbooks (``.xlsx``) -> rows, with file and row number as the order.

Spark lists and reads the workbooks with the ``binaryFile`` source; a
workbook cannot be split, so each is parsed whole by one task with
``mapInPandas``.  The first sheet is read with the standard library's
``zipfile`` and ``xml.etree``: shared strings, inline strings, numbers and
booleans.  Row 1 is the header; columns are matched to the declared schema by
name, and numbers in timestamp or date columns are read as spreadsheet serial
dates (days since 1899-12-30).
"""

from __future__ import annotations

import sys

import datetime as dt
import io
import re
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from xml.etree import ElementTree as ET
from xml.parsers import expat

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, TimestampNTZType, TimestampType

from urbanflow.schemas import struct

# Task-side functions travel by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
SERIAL_EPOCH = dt.datetime(1899, 12, 30)
ROW, CELL, VALUE, TEXT = (f"{NS['m']}}}{name}" for name in ("row", "c", "v", "t"))
CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


@cache
def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    sheet = workbook.find("m:sheets/m:sheet", NS)
    rel_id = sheet.get(f"{{{NS['r']}}}id")
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ET.fromstring(book.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iterfind(".//m:t", NS)) for si in root.findall("m:si", NS)]


def _sheet_parser(strings: list[str], rows: list[tuple[int, dict[int, object]]]):
    """A parser that adds each row of a sheet to ``rows`` as soon as it has read it; no tree of elements is built."""
    values: dict[int, object] = {}
    text: list[str] = []
    inline: list[str] = []
    number, place, kind, value = 0, 0, "n", ""

    def start(tag: str, attributes: dict[str, str]) -> None:
        nonlocal values, number, place, kind, value
        if tag == VALUE or tag == TEXT:
            text.clear()
        elif tag == CELL:
            ref = CELL_REF.match(attributes.get("r", ""))
            place = _column_index(ref[1]) if ref else len(values)
            kind, value = attributes.get("t", "n"), ""
            inline.clear()
        elif tag == ROW:
            number, values = int(attributes["r"]), {}

    def end(tag: str) -> None:
        nonlocal value
        if tag == VALUE:
            value = "".join(text)
        elif tag == TEXT:
            inline.append("".join(text))
        elif tag == ROW:
            rows.append((number, values))
        elif tag != CELL:
            return
        elif kind == "inlineStr":
            values[place] = "".join(inline)
        elif not value:
            return
        elif kind == "n":
            values[place] = float(value)
        elif kind == "s":
            values[place] = strings[int(value)]
        elif kind in ("str", "e"):
            values[place] = value
        else:
            values[place] = value == "1" if kind == "b" else float(value)

    parser = expat.ParserCreate(namespace_separator="}")
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, text.append
    return parser


def read_sheet_cells(content: bytes) -> Iterator[tuple[int, dict[int, object]]]:
    """``(row number, {column index: value})`` for each row of the first sheet."""
    rows: list[tuple[int, dict[int, object]]] = []
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        parser = _sheet_parser(_shared_strings(book), rows)
        with book.open(_first_sheet_path(book)) as sheet:
            while piece := sheet.read(1 << 18):
                parser.Parse(piece)
                yield from rows
                rows.clear()
            parser.Parse(b"", True)
    yield from rows


def _time(value):
    if isinstance(value, float):
        return SERIAL_EPOCH + dt.timedelta(microseconds=round(value * 86_400_000_000))
    return pd.to_datetime(value).to_pydatetime()


def _date(value):
    return _time(value).date() if isinstance(value, float) else _time(value)


def _number(kind: type) -> Callable:
    return lambda value: kind(value) if not isinstance(value, str) or value.strip() else None


def _text(value) -> str:
    return str(int(value)) if isinstance(value, float) and value.is_integer() else str(value)


def _converter(data_type) -> Callable:
    """The function that turns a cell's value into one of ``data_type``; it is chosen once per column."""
    if isinstance(data_type, DateType):
        return _date
    if isinstance(data_type, TimestampType | TimestampNTZType):
        return _time
    if isinstance(data_type, DoubleType):
        return _number(float)
    return _number(int) if isinstance(data_type, IntegerType | LongType) else _text


def _parser(ddl: str):
    converters = {f.name: _converter(f.dataType) for f in struct(ddl)}

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = read_sheet_cells(bytes(content))
                header = next(rows, None)
                if header is None:
                    continue
                names = {str(v): i for i, v in header[1].items()}
                out: dict[str, list] = {"file": [], "row_number": []} | {name: [] for name in converters}
                found = [(out[name].append, names.get(name), convert) for name, convert in converters.items()]
                for number, values in rows:
                    out["file"].append(path)
                    out["row_number"].append(number)
                    for append, place, convert in found:
                        value = values.get(place)
                        append(None if value is None else convert(value))
                yield pd.DataFrame(out)

    return parse


def scan_workbooks(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Rows of the first sheet of every ``.xlsx`` under ``path``: ``file``, ``row_number`` and ``ddl``'s columns."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true").load(path).select("path", "content")
    )
    return files.mapInPandas(_parser(ddl), f"file STRING, row_number BIGINT, {ddl}")
