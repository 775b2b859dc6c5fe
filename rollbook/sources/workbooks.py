"""Decode XLSX workbooks into rows of text cells, in parallel across files.

Spark has no XLSX source, so tasks unzip each workbook and read its cells with the standard
library. Headers, missing values, ids and rejects are handled downstream by the same Spark plan as
for CSV files. The format caps a sheet at 1,048,576 rows, which bounds a task's work per file.
A task keeps only a few pieces in memory at a time, plus the workbook's shared strings.
"""

import io
import lzma
import posixpath
import re
import struct
import sys
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import islice
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_PIECE = 10_000
CELLS_PER_PIECE = 250_000
# Maximum pieces to buffer. Larger workbooks are decoded twice; the first pass only validates them.
PIECES_HELD = 16

# Worksheet size limits of the XLSX format.
MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384

_PIECE_COLUMNS = (
    "sheet_no int, sheet_name string, is_first boolean, header array<string>, "
    "records array<struct<record_no: bigint, fields: array<string>>>"
)
_PIECE_TYPE = pa.struct(
    {
        "sheet_no": pa.int32(),
        "sheet_name": pa.string(),
        "is_first": pa.bool_(),
        "header": pa.list_(pa.string()),
        "records": pa.list_(
            pa.struct({"record_no": pa.int64(), "fields": pa.list_(pa.string())})
        ),
    }
)
_UNREADABLE = (None, None, True, None, [])

# Exceptions raised by a corrupt archive, malformed XML or a broken reference between parts.
_DAMAGE = (
    BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
    ElementTree.ParseError,
    LookupError,
    ValueError,
    ArithmeticError,
)

# Ids of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Quoted, escaped and bracketed parts of a number format, whose letters are not date tokens.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')
# XLSX escape sequence for characters that XML cannot represent, such as `_x000D_`.
_ESCAPED_CHARACTER = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")


def workbook_pieces(files: DataFrame, all_sheets: bool = False) -> DataFrame:
    """Decode `(file_id, file_bytes)` into pieces; see `rollbook.sources.scan`.

    Only the first worksheet in tab order is read unless `all_sheets` is set. Pieces also include
    `sheet_no` and `sheet_name`. Empty or missing cells become empty strings and error cells become
    null. Empty rows and columns without a header are dropped.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, content in zip(
                batch["file_id"], batch["file_bytes"], strict=True
            ):
                for piece in decode_workbook(
                    content.as_py(), None if all_sheets else 1
                ):
                    yield piece.add_column(0, "file_id", pa.repeat(file_id, 1))

    id_type = files.schema["file_id"].dataType.simpleString()
    return files.select("file_id", "file_bytes").mapInArrow(
        decode_partition, f"file_id {id_type}, {_PIECE_COLUMNS}"
    )


def decode_workbook(
    content: bytes, sheet_limit: int | None
) -> Iterable[pa.RecordBatch]:
    """Return one batch per piece, or a single unreadable piece if decoding fails at any point."""

    def to_batch(piece: tuple) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(pa.array([piece], _PIECE_TYPE))

    def iter_batches() -> Iterator[pa.RecordBatch]:
        return map(to_batch, _Workbook(content).pieces(sheet_limit))

    try:
        batches = iter_batches()
        buffered = list(islice(batches, PIECES_HELD))
        remaining_count = sum(1 for _ in batches)
    except _DAMAGE:
        return [to_batch(_UNREADABLE)]
    return iter_batches() if remaining_count else buffered


class _Workbook:
    """An XLSX reader that decodes cells using the workbook's shared strings and date settings."""

    def __init__(self, content: bytes) -> None:
        self.archive = ZipFile(io.BytesIO(content))
        main_part = dict(self._links("").values())["officeDocument"]
        relationships = self._links(main_part)
        part_paths = dict(relationships.values())
        workbook_xml = self._xml(main_part)

        self.sheets = []
        for sheet_no, sheet in enumerate(
            workbook_xml.iterfind("{*}sheets/{*}sheet"), start=1
        ):
            part_type, path = relationships[
                {_local_name(name): value for name, value in sheet.items()}["id"]
            ]
            if part_type == "worksheet":
                self.sheets.append((sheet_no, sheet.get("name"), path))
        if not self.sheets:
            raise ValueError("The workbook has no worksheet")

        properties = workbook_xml.iterfind("{*}workbookPr")
        self.from_1904 = any(
            element.get("date1904") in ("1", "true") for element in properties
        )
        shared_strings = self._xml(part_paths.get("sharedStrings")).iterfind("{*}si")
        self.strings = [_join_text_runs(entry) for entry in shared_strings]
        self.date_styles = _find_date_styles(self._xml(part_paths.get("styles")))

    def pieces(self, sheet_limit: int | None) -> Iterator[tuple]:
        for sheet_no, name, path in islice(self.sheets, sheet_limit):
            columns, header, records, is_first = [], [], [], True
            for row_no, cells in self._rows(path):
                if row_no == 1:
                    columns = sorted(cells)
                    header = [cells[column_no] or "" for column_no in columns]
                    continue
                records.append(
                    (row_no, [cells.get(column_no, "") for column_no in columns])
                )
                if (
                    len(records) == ROWS_PER_PIECE
                    or len(records) * len(columns) >= CELLS_PER_PIECE
                ):
                    yield sheet_no, name, is_first, header, records
                    records, is_first = [], False
            if records or is_first:
                yield sheet_no, name, is_first, header, records

    def _xml(self, path: str | None) -> Element:
        return (
            ElementTree.fromstring(self.archive.read(path))
            if path
            else Element("absent")
        )

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Return the type and target path of each relationship of `part`, keyed by id."""
        folder, name = posixpath.split(part)
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(posixpath.join("/", folder, rel.attrib["Target"]))[
                    1:
                ],
            )
            for rel in self._xml(posixpath.join(folder, "_rels", f"{name}.rels"))
        }

    def _rows(self, path: str) -> Iterator[tuple[int, dict[int, str | None]]]:
        row_no = 0
        for _, row in ElementTree.iterparse(self.archive.open(path)):
            if not row.tag.endswith("}row"):
                continue
            prev_row_no = row_no
            row_no = int(row.get("r", row_no + 1))
            column_no = 0
            cells = {}
            if not prev_row_no < row_no <= MAX_ROWS:
                raise ValueError(f"Row {row_no} cannot follow row {prev_row_no}")
            for cell in row:
                column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
                if not 0 < column_no <= MAX_COLUMNS:
                    raise ValueError(f"A sheet has no column {column_no}")
                if (text := self._text(cell)) != "":
                    cells[column_no] = text
            if cells:
                yield row_no, cells
            row.clear()

    def _text(self, cell: Element) -> str | None:
        cell_type, raw_value = cell.get("t", "n"), ""
        for child in cell:
            if child.tag.endswith("}is"):
                return _join_text_runs(child)
            if child.tag.endswith("}v"):
                raw_value = child.text or ""
        if cell_type == "e":
            return None
        if cell_type == "str" or raw_value == "":
            return _unescape(raw_value)
        if cell_type == "s":
            return self.strings[int(raw_value)]
        if cell_type == "b":
            return str(raw_value in ("1", "true"))
        if cell_type == "d":
            return (
                datetime.fromisoformat(raw_value)
                .replace(tzinfo=None)
                .isoformat("T", "seconds")
            )
        if int(cell.get("s", 0)) in self.date_styles:
            return _format_serial_date(float(raw_value), self.from_1904)
        return _format_number(raw_value)


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789")[:3]:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _unescape(text: str) -> str:
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _join_text_runs(entry: Element) -> str:
    """Concatenate a string's rich text runs, excluding phonetic hints."""
    runs = (child for child in entry if not child.tag.endswith("}rPh"))
    texts = (
        node.text or ""
        for run in runs
        for node in run.iter()
        if node.tag.endswith("}t")
    )
    return _unescape("".join(texts))


def _find_date_styles(styles: Element) -> set[int]:
    """Return the indexes of the cell styles that use a date or time format."""
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        tokens = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        is_date_format[int(custom_format.attrib["numFmtId"])] = bool(
            re.search("[ymdhs]", tokens, re.I)
        )
    return {
        style_no
        for style_no, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        if is_date_format.get(int(style.get("numFmtId", 0)))
    }


def _format_serial_date(serial: float, from_1904: bool) -> str | None:
    # Excel's 1900 date system counts the nonexistent 29 February 1900 as day 60.
    epoch = datetime(1899, 12, 31 if 0 <= serial < 60 else 30)
    try:
        elapsed = timedelta(seconds=int((serial * 86_400 + 0.5) // 1))
        return ((datetime(1904, 1, 1) if from_1904 else epoch) + elapsed).isoformat()
    except OverflowError:
        return None


def _format_number(stored: str) -> str:
    if integer_match := re.fullmatch(r"(-?\d+)(?:\.0*)?", stored):
        return str(int(integer_match[1]))
    return format(Decimal(repr(float(stored))).normalize(), "f")
