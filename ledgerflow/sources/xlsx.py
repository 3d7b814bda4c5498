"""Decoding XLSX workbooks into typed cells, many files in parallel.

``spark.read.format("binaryFile")`` lists and loads the workbooks; a
``mapInArrow`` step opens each one with the standard library's ``zipfile``
and reads its sheet XML part by part, emitting one row per non-empty
cell: ``(path, sheet_name, row_idx, col_idx, kind, value)``. A workbook
cannot be split, so parallelism is across files; every other step (layout,
labels, unpivot) stays in DataFrame operations on the cells. A file that
cannot be opened yields no cells and is reported by :func:`list_workbooks`
with NULL ``sheet_names``; a damaged sheet yields none either and is missing
from its workbook's ``sheet_names``, while the other sheets are read.

Cell kinds: ``number`` (plain decimal text), ``text``, ``date``
(``yyyy-MM-dd``, from number cells with a date format, in either date
system), ``bool`` (``TRUE``/``FALSE``) and ``error`` (such as ``#REF!``).
Shared, inline and rich-text strings are read, and formulas give their
cached value.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation
from functools import lru_cache, partial
from itertools import islice
from typing import IO
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, iterparse
from xml.parsers import expat

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.schemas import CELLS_SCHEMA
from ledgerflow.session import stage_table

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Built-in number formats that display dates (ECMA-376 Part 1, 18.8.30).
BUILTIN_DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}

_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
# Parts of a number format that are shown or spaced as they are: quoted text,
# bracketed conditions, and characters after a backslash, underscore or star.
_LITERAL = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
# What opening and parsing a damaged file can raise.
_DAMAGED = (zipfile.BadZipFile, zlib.error, expat.ExpatError, SyntaxError, LookupError, ValueError, EOFError,
            NotImplementedError, RuntimeError)
_CHUNK_CELLS = 50_000
_PART_BYTES = 1 << 16  # of a sheet's XML, parsed at once
DECIMALS = 10  # of numbers
FILES_PER_TASK = 200
OUTCOME = "sheet"  # kind of the rows that tell which sheets were read


def _q(tag: str) -> str:
    return f"{{{MAIN_NS}}}{tag}"


_C, _V, _IS, _T, _SHEET_DATA = map(_q, ("c", "v", "is", "t", "sheetData"))


@lru_cache(1 << 15)  # more than a sheet has columns
def column_number(letters: str) -> int:
    """``A`` -> 1, ``Z`` -> 26, ``AA`` -> 27."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _is_date_format(code: str) -> bool:
    stripped = _LITERAL.sub("", code).lower()
    return any(ch in stripped for ch in "dmy") and "general" not in stripped


def _date_styles(archive: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles (``s`` attribute) whose number format is a date."""
    try:
        data = archive.read("xl/styles.xml")
    except KeyError:
        return set()
    custom, xfs, in_cell_xfs = {}, [], False
    for event, el in iterparse(io.BytesIO(data), events=("start", "end")):
        if event == "start" and el.tag == _q("cellXfs"):
            in_cell_xfs = True
        elif event == "end" and el.tag == _q("cellXfs"):
            in_cell_xfs = False
        elif event == "end" and el.tag == _q("numFmt"):
            custom[int(el.get("numFmtId"))] = el.get("formatCode", "")
        elif event == "end" and el.tag == _q("xf") and in_cell_xfs:
            xfs.append(int(el.get("numFmtId", "0")))
    return {
        i for i, fmt in enumerate(xfs)
        if fmt in BUILTIN_DATE_FORMATS or (fmt in custom and _is_date_format(custom[fmt]))
    }


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    try:
        data = archive.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    strings = []
    for _, el in iterparse(io.BytesIO(data), events=("end",)):
        if el.tag == _q("si"):
            # Plain (<t>) and rich-text (<r><t>) strings; phonetic runs skipped.
            parts = []
            for child in el:
                if child.tag == _q("t"):
                    parts.append(child.text or "")
                elif child.tag == _q("r"):
                    parts.extend(t.text or "" for t in child.iter(_q("t")))
            strings.append("".join(parts))
            el.clear()
    return strings


def _sheet_parts(archive: zipfile.ZipFile) -> tuple[list[tuple[str, str]], bool]:
    """(sheet name, part path) in workbook order, and whether the workbook
    uses the 1904 date system."""
    workbook = archive.read("xl/workbook.xml")
    rels = archive.read("xl/_rels/workbook.xml.rels")
    targets = {}
    for _, el in iterparse(io.BytesIO(rels), events=("end",)):
        if el.tag == f"{{{PKG_REL_NS}}}Relationship":
            target = el.get("Target", "")
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                posixpath.join("xl", target))
            targets[el.get("Id")] = path
    sheets, date1904 = [], False
    for _, el in iterparse(io.BytesIO(workbook), events=("end",)):
        if el.tag == _q("workbookPr"):
            date1904 = el.get("date1904", "0") in ("1", "true")
        elif el.tag == _q("sheet"):
            sheets.append((el.get("name"), targets.get(el.get(f"{{{REL_NS}}}id"))))
    return sheets, date1904


def plain_decimal(text: str) -> str:
    """Number text without an exponent and with ``DECIMALS`` decimals at most,
    which drops the noise of binary fractions; other text is kept as is."""
    if "e" not in text.lower() and len(text.partition(".")[2]) <= DECIMALS:
        return text
    try:
        number = Decimal(text)
        if not number.is_finite() or abs(number.adjusted()) > 400:  # more than a spreadsheet can hold
            return text
        if number.as_tuple().exponent < -DECIMALS:
            number = number.quantize(Decimal(1).scaleb(-DECIMALS), ROUND_HALF_UP, Context(prec=500))
        return format(number, "f")
    except InvalidOperation:
        return text


def serial_to_date(serial: float, date1904: bool) -> str:
    base = dt.date(1904, 1, 1) if date1904 else dt.date(1899, 12, 30)
    return (base + dt.timedelta(days=int(serial))).isoformat()


def _cell(el, strings: list[str], date_styles: set[int], date1904: bool) -> tuple[str, str] | None:
    """Kind and value of a cell element, or None if it is empty."""
    t = el.get("t", "n")
    if t == "inlineStr":
        is_ = el.find(_IS)
        return "text", "".join(x.text or "" for x in is_.iter(_T)) if is_ is not None else ""
    v = el.find(_V)
    raw = v.text if v is not None else None
    if raw is None:
        return None
    if t == "s":
        return "text", strings[int(raw)]
    if t == "str":
        return "text", raw
    if t == "e":
        return "error", raw
    if t == "b":
        return "bool", "TRUE" if raw.strip() == "1" else "FALSE"
    if t == "d":
        return "date", raw[:10]
    if int(el.get("s", "0")) in date_styles:
        return "date", serial_to_date(float(raw), date1904)
    return "number", plain_decimal(raw)


def _sheet_rows(sheet: IO[bytes]) -> Iterator[Element]:
    """Row elements of a sheet, forgotten once read. The parser builds them by
    itself, part by part, which takes far less time than an event for each
    element."""
    builder = TreeBuilder()
    top, rows = builder.start("top", {}), None  # gives access to the tree while it grows
    parser = XMLParser(target=builder)
    while part := sheet.read(_PART_BYTES):
        parser.feed(part)
        if rows is None:
            rows = top.find(f"*/{_SHEET_DATA}")
        if rows is not None and len(rows) > 1:
            yield from rows[:-1]  # the last one may go on
            del rows[:-1]
    parser.close()
    yield from top.iterfind(f"*/{_SHEET_DATA}/*")


def _sheet_cells(sheet: IO[bytes], strings: list[str], date_styles: set[int],
                 date1904: bool) -> Iterator[tuple[int, int, str, str]]:
    """Cells in sheet order. A value that contradicts its cell's type is given
    as text, which a check of the amounts then finds."""
    for row in _sheet_rows(sheet):
        for el in row.iter(_C):
            m = _CELL_REF.fullmatch(el.get("r", ""))
            if m is not None:
                try:
                    cell = _cell(el, strings, date_styles, date1904)
                except (ValueError, LookupError, OverflowError):
                    cell = "text", el.findtext(_V)
                if cell:
                    letters, number = m.groups()
                    yield int(number), column_number(letters), *cell


def _is_whole(archive: zipfile.ZipFile, part: str | None) -> bool:
    """Whether a sheet can be read to its end."""
    try:
        with archive.open(part or "") as sheet:
            expat.ParserCreate().ParseFile(sheet)
        return True
    except _DAMAGED:
        return False


def decode_workbook(path: str, content: bytes, outcomes: bool = False) -> Iterator[tuple]:
    """Cells of every whole sheet of one XLSX workbook. With ``outcomes``, a row
    of that kind follows those of each whole sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheets, date1904 = _sheet_parts(archive)
        strings = _shared_strings(archive)
        styles = _date_styles(archive)
        for name, part in sheets:
            if _is_whole(archive, part):
                with archive.open(part) as sheet:
                    for cell in _sheet_cells(sheet, strings, styles, date1904):
                        yield path, name, *cell
                if outcomes:
                    yield path, name, None, None, OUTCOME, "whole"


def workbook_sheet_names(content: bytes) -> list[str] | None:
    """Names of the whole sheets in workbook order, or None if the workbook
    cannot be opened."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            _shared_strings(archive)
            _date_styles(archive)
            return [name for name, part in _sheet_parts(archive)[0] if _is_whole(archive, part)]
    except _DAMAGED:
        return None


_CELLS = pa.schema([(f.name, pa.int32() if f.name in ("row_idx", "col_idx") else pa.string()) for f in CELLS_SCHEMA.fields])


def _cell_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _CELLS.types)], schema=_CELLS)


def _decode_batches(batches: Iterator[pa.RecordBatch], outcomes: bool = False) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            path = path.as_py()
            cells = decode_workbook(path, content.as_py(), outcomes)
            try:
                while rows := list(islice(cells, _CHUNK_CELLS)):
                    yield _cell_batch(rows)
                opened = "opened"
            except _DAMAGED:
                opened = "unreadable"  # nothing was decoded: a workbook fails before its first sheet
            if outcomes:
                yield _cell_batch([(path, None, None, None, OUTCOME, opened)])


def decode_workbooks(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cells and listing (``path``, ``sheet_names``) of the workbooks in
    ``files`` (``path``, ``content``), each decoded once.

    ``sheet_names`` holds the sheets that could be read to their end, NULL if
    the workbook could not be opened. Files are spread over tasks by number,
    since decoding takes far longer than moving them.
    """
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, files.count() // FILES_PER_TASK)
    decoded = stage_table(files.select("path", "content").repartition(tasks, "path").mapInArrow(
        partial(_decode_batches, outcomes=True), CELLS_SCHEMA), "decoded_workbooks")
    outcome = F.col("kind") == OUTCOME
    opened = F.bool_or(F.col("sheet_name").isNull() & (F.col("value") == "opened"))
    listing = decoded.where(outcome).groupBy("path").agg(F.when(opened, F.collect_set("sheet_name")).alias("sheet_names"))
    return decoded.where(~outcome), listing


def workbook_contents(spark: SparkSession, folder: str, only: DataFrame | None) -> DataFrame:
    """The folder's workbooks, or those whose ``path`` is in ``only``. Local
    files have plain paths, others the URI that Spark lists them by."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.xlsx").load(folder)
             .withColumn("path", F.regexp_replace("path", "^file:/+", "/")))
    return files if only is None else files.join(only.select("path").distinct(), "path", "left_semi")


def read_workbook_cells(spark: SparkSession, folder: str, only: DataFrame | None = None) -> DataFrame:
    """Decoded cells of every ``*.xlsx`` file under ``folder`` (recursively),
    or of those whose ``path`` is in ``only``.

    Files are spread over tasks; each task decodes whole files.
    """
    files = workbook_contents(spark, folder, only).select("path", "content")
    return files.mapInArrow(_decode_batches, CELLS_SCHEMA)


def _listing_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        names = [workbook_sheet_names(c) for c in batch["content"]]
        yield pd.DataFrame({"path": batch["path"], "sheet_names": names})


def list_workbooks(spark: SparkSession, folder: str, only: DataFrame | None = None) -> DataFrame:
    """The landing-folder listing: path, folder, file name, modification time,
    size and sheet names (NULL when the file cannot be opened)."""
    files = workbook_contents(spark, folder, only)
    names = files.select("path", "content").mapInPandas(
        _listing_batches, "path string, sheet_names array<string>")
    return (
        files.select("path", "modificationTime", "length")
        .join(names, "path")
        .select(
            "path",
            F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("file_path"),
            F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
            F.col("modificationTime").alias("modified_at"),
            F.col("length").alias("size_bytes"),
            "sheet_names",
        )
    )
