"""Seven synthetic users per source, with the expected job output."""

import gzip
from datetime import datetime

from rollbook.clock import RunClock
from tests.support.files import build_sheet_xml, workbook, write_files

RUN_TIME = datetime(2026, 2, 9)
CLOCK = RunClock(RUN_TIME)

CSV_TEXT = """user_id, Name ,GENDER,dob,City
1,Ada North,Female,1990-03-15,Avon
2,Ben East,m,2009/08/01,Brill
3,,,,Cole
4,Dee West,Unknown,2007-02-09,Derry
5,Eli South,M,2007-02-10,Eton
6,Fay Hill,f,not a date,Frome
7,Gus Dale,MALE,1985/12/31,Goole
"""

SHEET_ROWS = [
    ["User_Id", "name", "Gender", "DOB", "email", " country"],
    [1, "A. North", "male", "1970-01-01", "u1@example.com", "UK"],
    [2, "B. East", "M", "1980-01-01", "u2@example.com", "UK"],
    [3, "Cy Moor", "m", "1999-11-30", "u3@example.com", "IE"],
    [4, "D. West", "female", "2007-02-09", "u4@example.com", "IE"],
    [5, "E. South", "M", "2007-02-10", "u5@example.com", "UK"],
    [6, "F. Hill", "F", "1975-05-05", "u6@example.com", "UK"],
    [8, "Hal Ford", None, "1960-06-06", "u8@example.com", "FR"],
]
WORKBOOK = workbook({"Users": build_sheet_xml(*SHEET_ROWS)})

# Filtered out: user 2 is 16 by the CSV date, which takes precedence; user 5 is only 18;
# user 6's invalid CSV date overrides the valid workbook date.
FINAL_ROWS = [
    (1, "Ada North", "u1@example.com", "F", "15-03-1990", 35, RUN_TIME),
    (3, "Cy Moor", "u3@example.com", "M", "30-11-1999", 26, RUN_TIME),
    (4, "Dee West", "u4@example.com", "O", "09-02-2007", 19, RUN_TIME),
]

# Files with unusual names or deliberately corrupt content. All but the first two are rejected,
# for the reasons in EDGE_CASE_REJECT_REASONS.
EDGE_CASE_FILES = {
    "plain.csv": CSV_TEXT,
    "_day=1/x.csv": CSV_TEXT,
    "packed.csv.gz": gzip.compress(CSV_TEXT.encode()),
    "cut.csv.gz": gzip.compress(CSV_TEXT.encode())[:-30],
    "misnamed.GZ": CSV_TEXT,
    "packed.csv": gzip.compress(CSV_TEXT.encode()),
    "cut.csv": CSV_TEXT + '8,"Ha',
    "a/b/empty.csv": "",
    "_export.csv": CSV_TEXT,
    "_late/x.csv": CSV_TEXT,
    "a/.partial": CSV_TEXT,
}
EDGE_CASE_REJECT_REASONS = {
    name: "hidden_name" if name.startswith(("_", "a/.")) else "unreadable"
    for name in list(EDGE_CASE_FILES)[2:]
}
HUGE_ROW_NUMBER_WORKBOOK = workbook(
    {"A": build_sheet_xml(["USER_ID"]) + f'<row r="{"9" * 20}"><c><v>1</v></c></row>'}
)


def write_sample_folders(root):
    """Write the sample CSV and workbook folders, with one invalid record and one corrupt file."""
    return (
        write_files(root / "csv", {"users.csv": CSV_TEXT + "seven,Bad Id,,,\n"}),
        write_files(
            root / "workbooks", {"users.xlsx": WORKBOOK, "page.xlsx": "<html/>"}
        ),
    )
