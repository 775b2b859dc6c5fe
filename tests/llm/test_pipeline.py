"""Each corpus pipeline stage drops exactly the test rows designed to fail its filter."""

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    SYLLABLES,
    generate_text,
)
from tests.support.frames import bag, make_df
from tests.support.outages import get_file_mtimes

BENCHMARK_ITEM = generate_text(999, 25)
CYRILLIC = str.maketrans("abeghiklmnoprstuw", "абегхиклмнопрстуш")


def create_data_folder(spark, data_dir, docs_df):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = make_df(spark, "item_id bigint, text string", [(0, BENCHMARK_ITEM)])
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_stages_drop_expected_rows_and_run_resumes_after_completed_stages(
    spark, tmp_path
):
    languages = list(SYLLABLES)
    sources = ["web", "books", None, "web"]
    clean_rows = [
        (
            n,
            generate_text(n, 300, languages[n % 3]),
            languages[n % 3] if n else None,
            sources[n % 4],
        )
        for n in range(60)
    ]
    rejects_by_stage = {
        "quality_rules": [(100, None, None, None), (101, "spam " * 90, "aa", "web")],
        "language_id": [(102, generate_text(102).translate(CYRILLIC), None, "web")],
        "near_duplicates": [
            clean_rows[3],
            (103, clean_rows[6][1].upper(), "aa", "books"),
        ],
        "decontamination": [
            (
                None,
                f"{generate_text(104)} {BENCHMARK_ITEM} {generate_text(105)}",
                "aa",
                "web",
            )
        ],
    }
    rows = clean_rows + [
        row for rejects in rejects_by_stage.values() for row in rejects
    ]
    docs_df = make_df(spark, DOCUMENT_SCHEMA, rows).selectExpr(
        "*", *(f"0 AS {name}" for name in CONFLICTING_COLUMNS)
    )
    data_dir = create_data_folder(spark, tmp_path, docs_df)
    columns = docs_df.columns

    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        for row in rejects_by_stage[name]:
            rows.remove(row)
        assert docs_df.columns == columns
        assert sorted(map(repr, rows)) == sorted(
            repr(row[:4]) for row in docs_df.collect()
        ), name

    mixed_rows = corpus_pipeline.run(spark, data_dir).collect()
    (tmp_path / "source_mix" / "_temporary").mkdir(parents=True)
    mtimes_before_resume = get_file_mtimes(tmp_path)
    assert (
        corpus_pipeline.run_stages(spark, data_dir, output=data_dir)
        == f"{data_dir}/source_mix-2"
    )
    assert bag(spark.read.parquet(f"{data_dir}/source_mix-2")) == bag(mixed_rows)
    assert mtimes_before_resume.items() < get_file_mtimes(tmp_path).items()
    assert {row[:4] for row in mixed_rows} <= set(clean_rows)
    assert (
        len({(row.doc_id, row["_epoch"]) for row in mixed_rows})
        == len(mixed_rows)
        == 1.5 * len(clean_rows)
    )


def test_empty_input_returns_empty_mix(spark, tmp_path):
    mixed_df = corpus_pipeline.run(
        spark, create_data_folder(spark, tmp_path, make_df(spark, DOCUMENT_SCHEMA, []))
    )
    assert mixed_df.isEmpty() and mixed_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "epoch",
    ]
