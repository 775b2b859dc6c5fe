"""Business rules shared by the RAW and FINAL layers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from rollbook.functions.codes import GENDER_CODES
from rollbook.functions.dates import BIRTH_DATE_FORMATS, DateFormat


@dataclass(frozen=True)
class LayerRules:
    """Configuration for record cleansing and FINAL eligibility.

    Attributes:
        age_limit: FINAL keeps users who are older than this, so 18 means 19 and over.
        date_forms: Accepted birth date formats.
        gender_codes: Mapping from trimmed, lower-case gender values to their codes.
        name_falls_back: Whether a null name in the primary source is filled from the secondary.
        match_null_keys: Whether to use a null-safe join on the id. This matches unrelated users
            and grows quadratically with the number of null ids; `count_final_pairs` reports the
            extra rows.
    """

    age_limit: int = 18
    date_forms: Sequence[DateFormat] = BIRTH_DATE_FORMATS
    gender_codes: Mapping[str, str] = field(default_factory=lambda: GENDER_CODES)
    name_falls_back: bool = True
    match_null_keys: bool = False


DEFAULT_RULES = LayerRules()
