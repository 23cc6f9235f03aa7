"""Spreadsheet workbooks (``.xlsx``) read as Spark rows.

An ``.xlsx`` file is a zip of XML parts. Workbooks are listed with the
``binaryFile`` source and each one is decoded inside a task
(``mapInPandas``): the sheet at the requested position (workbook order),
shared and inline strings, booleans and numbers, and sparse rows. Tasks emit
one row per non-empty cell ``(path, row, col, value)``; skipping rows, naming
columns from the header row and assembling records are Spark operations, so
one file is one task and no workbook passes through the driver.
"""

from __future__ import annotations

import io
import re
import sys
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELL_SCHEMA = "path string, row int, col int, value string"

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"([A-Z]+)([0-9]+)")


def column_index(letters: str) -> int:
    """Zero-based column of ``A``, ``B``, ..., ``Z``, ``AA``, ..."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _sheet_part(z: zipfile.ZipFile, position: int) -> str | None:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheets = wb.findall("m:sheets/m:sheet", _NS)
    if position >= len(sheets):
        return None
    rid = sheets[position].get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return None


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def sheet_cells(content: bytes, position: int) -> Iterator[tuple[int, int, str]]:
    """``(row, col, text)`` of every non-empty cell of the sheet at ``position`` (1-based rows)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        part = _sheet_part(z, position)
        if part is None:
            return
        shared = _shared_strings(z)
        with z.open(part) as fh:
            for _event, el in ET.iterparse(fh):
                if el.tag != f"{{{_NS['m']}}}c":
                    continue
                m = _REF.fullmatch(el.get("r", ""))
                kind = el.get("t", "n")
                v = el.find("m:v", _NS)
                if kind == "inlineStr":
                    text = "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))
                elif v is None or v.text is None:
                    text = None
                elif kind == "s":
                    text = shared[int(v.text)]
                elif kind == "b":
                    text = "true" if v.text == "1" else "false"
                else:
                    text = v.text
                if m and text is not None:
                    yield int(m.group(2)), column_index(m.group(1)), text
                el.clear()


def scan_cells(spark: SparkSession, folder: str, sheet: int) -> DataFrame:
    """Every non-empty cell of sheet ``sheet`` (zero-based, workbook order) of each workbook in ``folder``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder).select("path", "content")
    # The decoder ships with the task itself, so executors need only the
    # standard library and pandas, not this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                cells = list(sheet_cells(bytes(content), sheet))
                yield pd.DataFrame({
                    "path": [path] * len(cells),
                    "row": pd.array([c[0] for c in cells], dtype="int32"),
                    "col": pd.array([c[1] for c in cells], dtype="int32"),
                    "value": [c[2] for c in cells],
                })

    return files.mapInPandas(decode, CELL_SCHEMA)


def sheet_rows(cells: DataFrame, skip_rows: int = 0) -> DataFrame:
    """Records of a sheet: rows after ``skip_rows`` give the header, later rows the data.

    Header names are read from the header row of every workbook (they must
    agree); columns without a header are dropped. Values stay text; the
    loaders type them. Returns ``(path, row, <header columns>)``.
    """
    header_row = skip_rows + 1
    names = (cells.where(F.col("row") == header_row).select("col", F.trim("value").alias("name"))
             .distinct().orderBy("col").collect())
    by_col: dict[int, str] = {}
    for r in names:
        if r["col"] in by_col and by_col[r["col"]] != r["name"]:
            raise ValueError(f"workbooks disagree on the header of column {r['col']}")
        by_col[r["col"]] = r["name"]
    records = (cells.where(F.col("row") > header_row)
               .groupBy("path", "row")
               .agg(F.map_from_entries(F.collect_list(F.struct("col", "value"))).alias("cells")))
    return records.select("path", "row", *[F.col("cells")[c].alias(n) for c, n in sorted(by_col.items())])


def read_workbooks(spark: SparkSession, folder: str, sheet: int, skip_rows: int = 0) -> DataFrame:
    """Records of sheet ``sheet`` of every workbook in ``folder`` after ``skip_rows`` rows, header next."""
    return sheet_rows(scan_cells(spark, folder, sheet), skip_rows)
