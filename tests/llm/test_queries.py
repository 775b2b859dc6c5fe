"""Every built-in query handles empty tables and returns a result for each synthetic edge case."""

import os
import subprocess
import sys
from functools import partial

import pytest
from pyspark import cloudpickle

from rollbook.llm import queries
from rollbook.llm.features import bag_of
from rollbook.llm.toxicity import SubwordSettings
from rollbook.registry import get_public_functions
from tests.llm.corpus import CONFLICTING_COLUMNS, DOCUMENT_SCHEMA, generate_text
from tests.support.frames import make_df

QUERIES = get_public_functions(queries.__name__)
TEXTS = [
    None,
    "",
    " \n",
    "\0",
    "x" * 3_000_000,
    generate_text(1),
    generate_text(1),
    generate_text(2, 80, "bb"),
]
IDS = [*range(len(TEXTS)), None]

EDGE_CASE_TABLES = {
    "documents": (
        DOCUMENT_SCHEMA,
        [
            (n, text, [None, "aa"][n % 2], [None, "", "s"][n % 3])
            for n, text in enumerate(TEXTS)
        ]
        + [(None, None, None, None)],
    ),
    "labels": (
        "doc_id bigint, quality int, toxic int",
        [
            (0, 0, 1),
            (4, 0, 0),
            (5, 1, 0),
            (6, None, None),
            (7, 1, 1),
            (None, 1, 1),
            (99, 0, 0),
        ],
    ),
    "pages": (
        "page_id bigint, url string",
        list(zip(IDS, [*TEXTS, "://"], strict=True)),
    ),
    "benchmark": (
        "item_id bigint, text string",
        [(None, generate_text(1, 20)), (1, None), (2, "")],
    ),
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Create one directory of empty tables and one with every edge-case row duplicated."""
    extra_columns = [
        f"0 AS {name}"
        for name in (*CONFLICTING_COLUMNS, "label", "held_out", "predicted", "host")
    ]
    paths = [str(tmp_path_factory.mktemp(name)) for name in ("empty", "odd")]
    for path, copies in zip(paths, (0, 2), strict=True):
        for name, (schema, rows) in EDGE_CASE_TABLES.items():
            df = make_df(spark, schema, rows * copies).selectExpr("*", *extra_columns)
            df.write.parquet(f"{path}/{name}.parquet")
    return paths


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_and_edge_case_tables(spark, folders, name):
    empty_df, edge_case_df = (QUERIES[name](spark, data_dir) for data_dir in folders)
    assert empty_df.dtypes == edge_case_df.dtypes and empty_df.collect() == []
    rows = edge_case_df.collect()
    assert {row[0] for row in rows} == set(IDS) and len(set(map(repr, rows))) == len(
        IDS
    )
    assert "score" not in edge_case_df.columns or all(
        0 <= row.score <= 1 for row in rows
    )


def test_pickled_task_runs_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(
        partial(bag_of, b"some words", SubwordSettings().subwords, 19)
    )
    subprocess.run(
        [sys.executable, "-c", "import pickle, sys; pickle.load(sys.stdin.buffer)()"],
        input=pickled_task,
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": ""},
        check=True,
    )
