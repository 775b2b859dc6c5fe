"""Helpers for building small synthetic test corpora."""

import random
import re

from tests.support.frames import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "aa": "ta ke mi no ru sha wen li po tho an er ing ble".split(),
    "bb": "ach ung keit ver zü pf sch ein ö ber tz ge äu lich".split(),
    "cc": "ción ez ña ado rr ue mente ía gos qui llo ja os có".split(),
}

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "key row_key row words group plan epoch score kept verdict fingerprint size".split()
)


def generate_text(seed, num_words=120, lang="aa"):
    """Generate sentences of random words, each with one to four syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        + rng.choice([""] * 9 + ["."])
        for _ in range(num_words)
    )


def create_texts_df(spark, texts):
    """Create a `(doc_id, text)` DataFrame with sequential IDs starting at 0."""
    return make_df(spark, "doc_id bigint, text string", list(enumerate(texts)))


def collect_by_id(df, id_col="doc_id"):
    return {row[id_col]: row for row in df.collect()}


def is_efficient_native_plan(plan):
    return not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
