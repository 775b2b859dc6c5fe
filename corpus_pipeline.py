"""Build a training data mix from raw documents in five sequential stages.

Each stage is checkpointed as Parquet on shared storage, so losing an executor recomputes at most
part of one stage. All stages except the last preserve their input columns.

Edge cases: null and empty texts are dropped in the first stage. A null `lang` only excludes a
document from the language counts. Duplicate rows are deduplicated. A null `source` is treated as a
separate source, and a null `doc_id` as a regular id that sorts last. Empty input gives an empty mix.
"""

import argparse
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.compression import filter_by_quality
from rollbook.llm.decontamination import drop_contaminated
from rollbook.llm.documents import read_corpus_table
from rollbook.llm.languages import filter_by_language, train_language_model
from rollbook.llm.mixing import mix_documents
from rollbook.llm.queries import NEAR_DUPLICATE_SETTINGS, SOURCE_MIX
from rollbook.llm.simhash import drop_near_duplicates
from rollbook.session import build_session
from rollbook.workspace import literally, path_exists, new_temp_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or have a compression ratio unlike prose."""
    return filter_by_quality(docs)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on `lang` and drop documents mostly in unrecognized languages.

    If no document has a `lang` label, all documents are kept.
    """
    model = train_language_model(docs)
    return filter_by_language(docs, model) if model.languages else docs


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs, NEAR_DUPLICATE_SETTINGS)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share; `epoch` distinguishes copies."""
    return mix_documents(docs, SOURCE_MIX)


STAGES = [
    ("quality_rules", quality_rules),
    ("language_id", language_id),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from `documents` in `sf_dir`, using a new shared temp directory."""
    return spark.read.parquet(
        literally(run_stages(spark, sf_dir, new_temp_path(spark, "corpus")))
    )


def run_stages(spark: SparkSession, sf_dir: str, output: str) -> str:
    """Write each stage to `output/<stage name>` and return the path of the last stage.

    An interrupted run can be resumed: completed stages are skipped, and an incomplete stage is
    rerun into a directory with a numeric suffix, leaving its partial output in place.
    """
    path = f"{sf_dir}/documents.parquet"
    for name, stage in STAGES:
        docs = spark.read.parquet(literally(path))
        path = f"{output}/{name}"
        for attempt in count(2):
            if path_exists(spark, f"{path}/_SUCCESS"):
                break
            if not path_exists(spark, path):
                stage(spark, docs, sf_dir).write.parquet(path)
                break
            path = f"{output}/{name}-{attempt}"
    return path


def main() -> None:
    """Run the pipeline from the command line or `spark-submit` and print the output path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a folder that all executors share, for the stages' results"
    )
    args = parser.parse_args()
    print(run_stages(build_session("corpus-pipeline"), args.data_dir, args.output))


if __name__ == "__main__":
    main()
