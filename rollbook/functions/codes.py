"""Lookups against small code mappings embedded in the query plan as map literals."""

from collections.abc import Mapping
from itertools import chain
from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, lower, try_element_at

from rollbook.functions.text import normalize_text

# Maps normalized gender values to codes; any other value maps to OTHER_GENDER.
GENDER_CODES = MappingProxyType({"male": "M", "m": "M", "female": "F", "f": "F"})
OTHER_GENDER = "O"


def map_values(value: Column, codes: Mapping) -> Column:
    """Look up the value in `codes`, returning null if there is no match."""
    entries = map(lit, chain.from_iterable(codes.items()))
    return try_element_at(create_map(*entries), value)


def map_gender_code(gender: Column, codes: Mapping[str, str] = GENDER_CODES) -> Column:
    """Map a gender to its code, ignoring case and surrounding whitespace; null if unmapped."""
    # Try the untrimmed value first: trimming dominates the cost, and few values need it.
    untrimmed_match = map_values(lower(gender.cast("string")), codes)
    return coalesce(untrimmed_match, map_values(normalize_text(gender), codes))


def gender_code(gender: Column, codes: Mapping[str, str] = GENDER_CODES) -> Column:
    """Return `M` or `F`, defaulting to the letter `O` for any other value, including null."""
    return coalesce(map_gender_code(gender, codes), lit(OTHER_GENDER))
