"""XLSX workbook builders and pure-Python reference parsers for CSV and XLSX input files."""

import io
import re
import zipfile
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from xml.dom import minidom
from xml.sax.saxutils import escape

import pyarrow.parquet as pq

from rollbook.functions.text import NULL_MARKERS

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Cell style indexes for generated workbooks, in `cellXfs` order.
PLAIN, BUILT_IN_DATE, CUSTOM_DATE, LABELLED_NUMBER = range(4)
_STYLES_XML = (
    r'<numFmts><numFmt numFmtId="164" formatCode="[$-409]yyyy\-mm\-dd"/>'
    r'<numFmt numFmtId="165" formatCode="[Red]&quot;days &quot;0\m"/></numFmts>'
    '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs><cellXfs>'
    '<xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


def build_sheet_xml(*rows):
    """Build row XML without cell references. Strings starting with `<c` are used as raw XML."""

    def build_cell_xml(value):
        if not isinstance(value, str):
            return "<c/>" if value is None else f"<c><v>{value}</v></c>"
        if value.startswith("<c"):
            return value
        return (
            f'<c t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        )

    return "".join(f"<row>{''.join(map(build_cell_xml, row))}</row>" for row in rows)


def workbook(sheets, shared="", from_1904=False):
    """Build XLSX bytes from `{sheet name: sheet XML}`, numbering parts in reverse tab order."""

    def build_relationships_xml(relationships):
        entries = "".join(
            f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in relationships
        )
        namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{entries}</Relationships>'

    part_numbers = range(len(sheets), 0, -1)
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="s{n}"/>' for name, n in zip(sheets, part_numbers)
    )
    parts = {
        "_rels/.rels": build_relationships_xml(
            [("main", "officeDocument", "xl/workbook.xml")]
        ),
        "xl/workbook.xml": (
            f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
            f"<sheets>{sheets_xml}</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            [
                ("a", "styles", "/xl/styles.xml"),
                ("b", "sharedStrings", "sharedStrings.xml"),
            ]
            + [(f"s{n}", "worksheet", f"worksheets/sheet{n}.xml") for n in part_numbers]
        ),
        "xl/styles.xml": f"<styleSheet {_SPREADSHEET_XMLNS}>{_STYLES_XML}</styleSheet>",
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{shared}</sst>",
    }
    for rows_xml, n in zip(sheets.values(), part_numbers):
        xml = f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        parts[f"xl/worksheets/sheet{n}.xml"] = xml
    with zipfile.ZipFile(content := io.BytesIO(), "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return content.getvalue()


def write_files(directory, files):
    """Write `{name: bytes or text}` to a directory and return its path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def csv_rows(content):
    """Parse CSV bytes with a state machine. Return `{record_no: fields}`, or None if unreadable."""
    try:
        text = content.decode("utf-8-sig") + "\n"
    except UnicodeDecodeError:
        return None
    records = []
    fields = []
    value = ""
    state = "start"
    for offset, char in enumerate(text):
        if state == "quoted":
            value, state = (value, "closed") if char == '"' else (value + char, state)
        elif char == '"' and state in ("start", "closed"):
            value = value + '"' * (state == "closed")
            state = "quoted"
        elif char == ",":
            fields = [*fields, value]
            value = ""
            state = "start"
        elif char == "\n":
            if fields or state != "start":
                records.append([*fields, value])
            fields, value, state = [], "", "start"
        elif text[offset : offset + 2] != "\r\n":
            value, state = value + char, "bare"
    return dict(enumerate(records, start=1)) if records and state != "quoted" else None


def read_workbook_sheets(content):
    """Return a sample workbook as `{sheet name: {row_no: cells}}`, or None if not a ZIP archive."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        if f"xl/{part}" not in archive.namelist():
            return []
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    shared = [
        get_text(entry, "t") for entry in find_elements("sharedStrings.xml", "si")
    ]
    format_ids = [
        xf.getAttribute("numFmtId")
        for xf in find_elements("styles.xml", "cellXfs")[0].childNodes
    ]
    from_1904 = (
        find_elements("workbook.xml", "workbookPr")[0].getAttribute("date1904") == "1"
    )
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
    targets = {
        relationship.getAttribute("Id"): relationship.getAttribute(
            "Target"
        ).removeprefix("/xl/")
        for relationship in find_elements("_rels/workbook.xml.rels", "Relationship")
    }

    def parse_cell(cell):
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type in ("inlineStr", "str") or not raw_value:
            return get_text(cell, "t") + raw_value
        if cell_type:
            return (
                shared[int(raw_value)]
                if cell_type == "s"
                else {"0": "False", "1": "True"}.get(raw_value)
            )
        if format_ids[int(cell.getAttribute("s"))] in ("14", "22", "164"):
            return (
                epoch + timedelta(seconds=round(float(raw_value) * 86_400))
            ).isoformat()
        return raw_value.removesuffix(".0")

    def iter_rows(sheet):
        for row in find_elements(targets[sheet.getAttribute("r:id")], "row"):
            cells = {
                cell.getAttribute("r")[0]: parse_cell(cell) for cell in row.childNodes
            }
            if non_empty_columns := [
                letter for letter, value in cells.items() if value != ""
            ]:
                letters = map(chr, range(ord("A"), ord(max(non_empty_columns)) + 1))
                yield int(row.getAttribute("r")), [
                    cells.get(letter, "") for letter in letters
                ]

    return {
        sheet.getAttribute("name"): dict(iter_rows(sheet))
        for sheet in find_elements("workbook.xml", "sheet")
    }


@dataclass
class ParsedFile:
    """A parsed file with the results of header, field count and user ID validation."""

    fault: str | None
    headers: list | None = None
    records: list = field(default_factory=list)

    @classmethod
    def of(cls, rows):
        """Validate parsed rows. Each entry in `records` is `(record_no, reason, {header: text})`."""
        if rows is None:
            return cls("unreadable")
        headers = [header.strip().upper() for header in rows.get(1, [])]
        if len(set(headers)) < len(headers):
            return cls("collision", headers)
        if "USER_ID" not in headers:
            return cls("no_key", headers)
        records = []
        for record_no, fields in rows.items():
            values = dict(zip(headers, fields))
            has_invalid_id = not re.fullmatch(
                r"[0-9]{1,18}(\.0)?",
                normalize_null_marker(values.get("USER_ID")) or "0",
            )
            reason = (
                "extra_fields"
                if len(fields) > len(headers)
                else "bad_id" if has_invalid_id else None
            )
            records += [(record_no, reason, values)] * (record_no > 1)
        return cls(None, headers, records)

    def accepted(self, fields):
        """Yield each valid record as `(user_id, *fields)`."""
        for _, reason, values in self.records:
            if reason is None:
                user_id = normalize_null_marker(values.get("USER_ID"))
                field_values = [
                    normalize_null_marker(values.get(name.upper())) for name in fields
                ]
                yield user_id and int(user_id.removesuffix(".0")), *field_values


def normalize_null_marker(text):
    return None if text in NULL_MARKERS else text


def read_inbox_rows(data_dir, source):
    """Read the inbox table rows for the `csv` or `sheet` source."""
    table_name = {"csv": "csv_files", "sheet": "workbook_files"}[source]
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def parse_inbox_files(data_dir):
    """Parse the files in both inbox tables into `{(source, file_id): ParsedFile}`."""

    def read_first_sheet(content):
        sheets = read_workbook_sheets(content)
        return sheets and next(iter(sheets.values()))

    return {
        (source, file["file_id"]): ParsedFile.of(reader(file["file_bytes"]))
        for source, reader in (("csv", csv_rows), ("sheet", read_first_sheet))
        for file in read_inbox_rows(data_dir, source)
    }
