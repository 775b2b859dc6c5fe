"""The cleansing rules as DuckDB expressions, used to build the reference SQL queries.

The reference queries favor simplicity over scalability. Tests compare the Spark queries against
them; the library itself never runs them.
"""

RUN_DATE = "DATE '2026-02-09'"
RUN_TIME = "TIMESTAMP '2026-02-09 00:00:00'"

_WHITESPACE_PATTERN = r"[\pZ\x09-\x0D\x1C-\x1F\x85]"
TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

UNIONED_SOURCES = """(
    SELECT 'csv' AS source, * FROM csv_users
    UNION ALL BY NAME
    SELECT 'sheet' AS source, * FROM sheet_users
)"""


def trim_whitespace(text: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def folded(text: str) -> str:
    """Return SQL that trims and lowercases a string."""
    return f"lower({trim_whitespace(text)})"


def gender_code(text: str) -> str:
    """Return SQL that maps a gender value to M, F or O."""
    return (
        f"CASE WHEN {folded(text)} IN ('male', 'm') THEN 'M' "
        f"WHEN {folded(text)} IN ('female', 'f') THEN 'F' ELSE 'O' END"
    )


def parse_strict_timestamp(text: str, pattern: str, *formats: str) -> str:
    """Return SQL that parses a timestamp matching `pattern` and one of `formats` (year >= 1)."""
    parsed = f"try_strptime({text}, {list(formats)})"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND year({parsed}) > 0 THEN {parsed} END"


def birth_date(text: str) -> str:
    """Return SQL that parses a birth date, yielding null if it is invalid."""
    pattern = rf"\d{{4}}(-\d\d?-\d\d?|/\d\d?/\d\d?|-\d\d-\d\dT{TIME_PATTERN})"
    parsed = parse_strict_timestamp(
        text, pattern, "%Y-%m-%d", "%Y/%m/%d", "%Y-%m-%dT%H:%M:%S"
    )
    return f"CAST({parsed} AS DATE)"


def parse_stored_date(text: str) -> str:
    """Return SQL that parses a birth date in the target tables' `dd-MM-yyyy` format."""
    parsed = parse_strict_timestamp(text, r"\d\d-\d\d-\d{4}", "%d-%m-%Y")
    return f"CAST({parsed} AS DATE)"


def format_stored_date(date_expr: str) -> str:
    """Return SQL that formats a date as `dd-MM-yyyy`."""
    return f"strftime({date_expr}, '%d-%m-%Y')"


def age(dob: str, as_of: str = RUN_DATE) -> str:
    """Return SQL that computes the age in completed years."""
    return (
        f"(year({as_of}) - year({dob}) "
        f"- CAST(strftime({dob}, '%m%d') > strftime({as_of}, '%m%d') AS BIGINT))"
    )


def latest_per_user(table: str) -> str:
    """Return a subquery that selects the latest row for each user in a source table."""
    return f"""(
        SELECT * FROM {table} WHERE user_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY exported_at DESC, row_id DESC) = 1
    )"""


def edit_distance(left: str, right: str) -> str:
    """Return SQL that computes the Levenshtein distance over code points.

    DuckDB counts bytes, so each character is first mapped to a single-byte placeholder.
    """
    alphabet = f"list_sort(list_distinct(string_split({left} || {right}, '')))"

    def encode_single_byte(text: str) -> str:
        placeholder = f"chr(CAST(list_position({alphabet}, letter) AS INTEGER))"
        return f"array_to_string([{placeholder} FOR letter IN string_split({text}, '')], '')"

    return (
        f"CASE WHEN strlen({left} || {right}) = length({left} || {right}) "
        f"THEN levenshtein({left}, {right}) "
        f"ELSE levenshtein({encode_single_byte(left)}, {encode_single_byte(right)}) END"
    )
