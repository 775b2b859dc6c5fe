"""Licence detection ignores formatting but not wording changes. Copyright holders are fictional."""

import textwrap
from pathlib import Path

import pytest

from rollbook.llm.known_licences import (
    APACHE_HEADER,
    BSD,
    BSD_THIRD_CLAUSE,
    MIT,
    known_licences,
)
from rollbook.llm.licences import licence_digests, scan_licences
from tests.llm.corpus import (
    collect_by_id,
    generate_text,
    is_efficient_native_plan,
    create_texts_df,
)
from tests.support.frames import bag, make_df, plan_of

NO_LICENCE = ([], None, None)
SYSTEM_LICENCES = Path("/usr/share/common-licenses")


def test_matching_ignores_formatting_but_not_wording(spark):
    bsd_text = BSD.format(third_clause=BSD_THIRD_CLAUSE)
    bsd_text = (
        bsd_text.replace("1. ", " * ")
        .replace("2. ", "(b) ")
        .replace("HOLDER OR", "OWNER OR")
    )
    mit_match = (["MIT"], "text", True)
    cases = {
        MIT: mit_match,
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2020 A. Nobody\r\n\r\n{MIT.upper()}": mit_match,
        textwrap.indent(f"© Nobody\n{textwrap.fill(MIT, 31)}", " // "): mit_match,
        MIT.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "”"): mit_match,
        f"Copyright 1999 Nobody\nAll rights reserved.\n\n{bsd_text}": (
            ["BSD-3-Clause"],
            "text",
            True,
        ),
        MIT.replace("free of charge", "for a fee"): NO_LICENCE,
        f"{generate_text(1)}\n\n{APACHE_HEADER}\n\n{generate_text(2)}": (
            ["Apache-2.0"],
            "paragraph",
            True,
        ),
        f"{generate_text(3, 200_000)}\nReleased under the MIT licence\nLicensed under CC BY-NC 4.0.": (
            ["CC-BY-NC-4.0", "MIT"],
            "line",
            False,
        ),
        "This is not released under the MIT License.": NO_LICENCE,
        "Licensed under the Apache License, Version 1.0": NO_LICENCE,
        "...": NO_LICENCE,
        "": NO_LICENCE,
        None: NO_LICENCE,
    }
    scanned_df = scan_licences(create_texts_df(spark, cases), known_licences(spark))
    rows_by_id = collect_by_id(scanned_df)
    assert [tuple(rows_by_id[doc_id][2:]) for doc_id in range(len(cases))] == [
        *cases.values()
    ]
    assert rows_by_id[0].digest == rows_by_id[3].digest != rows_by_id[5].digest
    assert rows_by_id[len(cases) - 1].digest is None
    assert is_efficient_native_plan(plan_of(scanned_df))


@pytest.mark.skipif(
    not SYSTEM_LICENCES.is_dir(), reason="needs Debian's copies of the licences"
)
def test_long_licences_match_on_full_text(spark):
    licence_by_filename = {
        "Apache-2.0": "Apache-2.0",
        "CC0-1.0": "CC0-1.0",
        "GFDL-1.3": "GFDL-1.3-only",
        "GPL-2": "GPL-2.0-only",
        "GPL-3": "GPL-3.0-only",
        "LGPL-2.1": "LGPL-2.1-only",
        "LGPL-3": "LGPL-3.0-only",
        "MPL-2.0": "MPL-2.0",
    }
    texts = {
        licence: (SYSTEM_LICENCES / name).read_text()
        for name, licence in licence_by_filename.items()
    }
    cases = {text: [licence] for licence, text in texts.items()} | {
        texts["Apache-2.0"].partition("APPENDIX")[0]: ["Apache-2.0"],
        texts["Apache-2.0"].replace("[yyyy]", "2020 A. Nobody"): ["Apache-2.0"],
        textwrap.indent(texts["GPL-3.0-only"].upper(), "# "): ["GPL-3.0-only"],
        texts["GPL-3.0-only"].replace("royalty-free", "paid"): None,
    }
    scanned_df = scan_licences(create_texts_df(spark, cases), known_licences(spark))
    full_text_matches = dict(
        scanned_df.filter("scope = 'text'").select("doc_id", "licences").collect()
    )
    assert [full_text_matches.get(doc_id) for doc_id in range(len(cases))] == [
        *cases.values()
    ]


def test_licence_digests_are_unique(spark):
    assert set(
        bag(licence_digests(known_licences(spark)).select("digest")).values()
    ) == {1}


def test_handles_duplicate_rows_null_ids_and_empty_tables(
    spark, nothing_fits_a_broadcast
):
    licences_df = make_df(
        spark,
        "licence string, permissive boolean, text string",
        [
            ("Own", False, "Ask first."),
            ("Own", False, "ask first"),
            ("Blank", True, None),
        ],
    )
    docs_df = make_df(
        spark, "doc_id bigint, text string", [(1, "ASK FIRST")] * 2 + [(None, "")]
    )
    docs_df = docs_df.selectExpr("*", "1 AS digest", "2 AS lines", "3 AS key")
    assert bag(scan_licences(docs_df, licences_df).select("doc_id", "licences")) == bag(
        [(1, ["Own"]), (None, [])]
    )
    assert scan_licences(docs_df.limit(0), licences_df).isEmpty()
    assert (
        scan_licences(docs_df, licences_df.limit(0)).filter("scope IS NULL").count()
        == 2
    )
