"""Normalize name, gender and birth date across source formats for person matching."""

import unicodedata
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    length,
    octet_length,
    regexp_replace,
    size,
    split,
    translate,
    trim,
    when,
    year,
)

from rollbook.functions.codes import map_gender_code
from rollbook.functions.dates import (
    BIRTH_DATE_FORMATS,
    DAY_FIRST,
    MONTH_FIRST,
    STORED,
    date_literal,
    parse_date,
)
from rollbook.functions.text import normalize_text, trim_space
from rollbook.operators.columns import with_columns_no_pushdown

MATCH_FIELDS = ("given", "family", "gender", "birth_date")

# Dates outside this year range (e.g. 1900-01-01, 9999-12-31) and the Unix epoch are placeholders.
PLAUSIBLE_YEARS = (1901, 2100)
EPOCH_DATE = date(1970, 1, 1)

# Maps lowercase accented Latin letters to their unaccented base letters.
_UNACCENTED_LETTERS = {
    letter: plain
    for letter in map(chr, range(0xE0, 0x180))
    if letter.islower() and (plain := unicodedata.normalize("NFD", letter)[0]) != letter
}


def with_match_fields(df: DataFrame) -> DataFrame:
    """Normalize `name` and add the `MATCH_FIELDS` columns, which are null if missing or invalid.

    Name parsing normalizes case, strips accents and punctuation, and reorders `Family, Given`.
    The first word is the given name and the rest is the family name. Single-word names are too
    ambiguous to match on, so both fields are null.
    """
    dob = trim_space(col("dob"))
    parsed_dob = coalesce(
        parse_date(dob, [*BIRTH_DATE_FORMATS, DAY_FIRST, STORED]),
        parse_date(dob, [MONTH_FIRST]),
    )
    name_parts = col("words")
    birth_date = col("born")
    is_plausible = year(birth_date).between(*PLAUSIBLE_YEARS) & (
        birth_date != date_literal(EPOCH_DATE)
    )
    match_columns = {
        "given": when(size(name_parts) == 2, get(name_parts, 0)),
        "family": get(name_parts, 1),
        "gender": map_gender_code(col("gender")),
        "birth_date": when(is_plausible, birth_date),
    }
    normalized_df = df.withColumn("name", normalize_text(col("name")))
    parsed_df = with_columns_no_pushdown(
        normalized_df, words=_parse_name_parts(col("name")), born=parsed_dob
    )
    return parsed_df.withColumns(match_columns).drop("words", "born")


def _parse_name_parts(name: Column) -> Column:
    """Split a normalized name into given and family parts.

    Accent removal and reordering are expensive, so they run only on names containing non-ASCII
    characters or a comma, respectively. Most names skip both.
    """
    translated = translate(
        name, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    unaccented = when(length(name) < octet_length(name), translated).otherwise(name)
    reordered = regexp_replace(unaccented, r"\A([^,]++),([^,]++)\z", "$2 $1")
    given_first = when(name.contains(","), reordered).otherwise(unaccented)
    return split(trim(regexp_replace(given_first, r"[^\p{L}\p{M}\p{N}]+", " ")), " ", 2)
