"""Record linkage and imputation queries over the ingested tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rollbook.matching import classifier, countries, links, unsupervised
from rollbook.matching.link_model import LinkModel
from rollbook.matching.people import MATCH_FIELDS, with_match_fields
from rollbook.operators.skew import ensure_min_partitions
from rollbook.sinks.folders import create_temp_table
from rollbook.sources.tables import read_sources, read_table
from rollbook.workspace import materialize, new_temp_path

# Labelled examples whose id is a multiple of this value are held out as the test set.
HOLDOUT_MODULUS = 5


def keyless_row_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose an id for CSV records that lack one, by exact birth date and fuzzy name match."""
    return links.propose_ids(*read_sources(spark, data_dir))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster user ids by shared email address to find duplicate accounts and households."""
    sheet_df, branch_df = (
        read_table(spark, data_dir, name).select("user_id", "email")
        for name in ("sheet_users", "branch_users")
    )
    return links.cluster_by_email(sheet_df.union(branch_df))


def match_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on the labelled pairs, and score every pair with it."""
    pairs = read_table(spark, data_dir, "match_labels")
    pairs = pairs.withColumn(
        "split_name", _assign_dataset_split("pair_id", "same_person")
    )
    features = materialize(
        classifier.compare_pairs(pairs, *read_sources(spark, data_dir))
    )
    model_path = new_temp_path(spark, "match-model")
    classifier.train_matcher(features.filter(col("split_name") == "train"), model_path)
    return classifier.score_pairs(features, model_path).select(
        "pair_id", "split_name", "same_person", "score", "predicted"
    )


def match_without_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each CSV record's best workbook match, if any, by name, gender and birth date.

    The result contains both row ids, the agreement level of each field, the learned `match_weight`
    in bits, the `match_probability`, the number of equally good candidates (`tied_partners`) and
    a `suspected_twin` flag.
    """
    csv_df, sheet_df = (
        with_match_fields(ensure_min_partitions(source)).select("row_id", *MATCH_FIELDS)
        for source in read_sources(spark, data_dir)
    )
    csv_df = materialize(csv_df)
    sheet_people = unsupervised.deduplicate_people(sheet_df)
    pair_counts = unsupervised.count_agreements(
        unsupervised.deduplicate_people(csv_df), sheet_people
    )
    model = LinkModel.fit(pair_counts)
    matches = unsupervised.find_best_matches(csv_df, sheet_people, model)
    return matches.withColumnsRenamed(
        {"row_id": "csv_row_id", "partner_id": "sheet_row_id"}
    )


def country_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model that predicts country from city, and apply it to every CSV user."""
    country_codes = read_table(spark, data_dir, "country_codes")
    users = countries.get_user_cities_and_codes(
        *read_sources(spark, data_dir), country_codes
    )
    users = materialize(
        users.withColumn("split_name", _assign_dataset_split("user_id", "known_code"))
    )
    model_df = countries.train_country_model(users.filter(col("split_name") == "train"))
    model_table = create_temp_table(spark, "country-model", model_df)
    return countries.predict_countries(users, model_table.read()).select(
        "user_id", "split_name", "known_code", "predicted_code", "confidence"
    )


def _assign_dataset_split(id_col: str, label_col: str) -> Column:
    return (
        when(col(label_col).isNull(), "unlabelled")
        .when(col(id_col) % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
