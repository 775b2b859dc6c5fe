"""Train a classifier on manually labelled pairs to predict whether two records are the same person.

Each field comparison yields one of a few levels, which become features for a logistic regression.
There are only a few hundred level combinations, so the labelled pairs are first aggregated into at
most that many weighted rows. Training therefore takes one pass over the pairs, and the model does
not depend on how they are partitioned.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    dayofmonth,
    levenshtein,
    lit,
    month,
    struct,
    substring,
    year,
)

from rollbook.functions.rules import first_matching_condition
from rollbook.matching.people import MATCH_FIELDS, with_match_fields
from rollbook.operators.skew import Salting, find_hot_keys, salted_join

MAX_NAME_EDIT_DISTANCE = 2
REGULARIZATION = 1e-3


def compare_pairs(pairs: DataFrame, csv: DataFrame, sheet: DataFrame) -> DataFrame:
    """Add an `evidence` comparison vector for each `(csv_row_id, sheet_row_id)` pair of records.

    Pairs that reference a missing record are dropped.
    """
    compared = pairs
    for side, records in (("csv", csv), ("sheet", sheet)):
        key = f"{side}_row_id"
        projected = records.select(col("row_id").alias(key), "name", "gender", "dob")
        joined = salted_join(
            compared, projected, [key], salting=Salting(find_hot_keys(pairs, [key]))
        )
        person = struct("name", *MATCH_FIELDS)
        compared = with_match_fields(joined).select(
            *compared.columns, person.alias(side)
        )
    evidence = _encode_comparisons(col("csv"), col("sheet"))
    return compared.select(*pairs.columns, evidence.alias("evidence"))


def train_matcher(labelled: DataFrame, model_dir: str) -> None:
    """Fit the model on compared pairs labelled by `same_person` and save it to a new directory."""
    label = col("same_person").cast("double").alias("label")
    weighted = labelled.groupBy("evidence", label).agg(count("*").alias("weight"))
    # Add one all-zero example per class so the fit is defined even if a class has no labels.
    null_person = lit(None).cast(
        "struct<name: string, given: string, family: string, gender: string, birth_date: date>"
    )
    prior = labelled.sparkSession.range(2).select(
        _encode_comparisons(null_person, null_person), col("id").cast("double"), lit(1)
    )
    examples = (
        weighted.union(prior).repartition(1).sortWithinPartitions(*weighted.columns)
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=REGULARIZATION, tol=1e-5
    )
    estimator.fit(_with_features(examples)).save(model_dir)


def score_pairs(compared: DataFrame, model_dir: str) -> DataFrame:
    """Add each pair's match probability as `score` and the match decision as `predicted`."""
    score = vector_to_array(col("probability"))[1]
    return (
        LogisticRegressionModel.load(model_dir)
        .transform(_with_features(compared))
        .select(*compared.columns, score.alias("score"))
        .withColumn("predicted", col("score") >= 0.5)
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(col("evidence")))


def _encode_comparisons(a: Column, b: Column) -> Column:
    """One-hot encode each field's comparison level. A missing field is encoded as all zeros."""

    def is_typo(field: str) -> Column:
        return levenshtein(a[field], b[field], MAX_NAME_EDIT_DISTANCE) >= 0

    def is_initial_of(short: Column, full: Column) -> Column:
        return short["given"] == substring(full["given"], 1, 1)

    dob_a, dob_b = a["birth_date"], b["birth_date"]
    date_parts = (year, month, dayofmonth)
    equal_parts = sum((part(dob_a) == part(dob_b)).cast("int") for part in date_parts)
    day_and_month_swapped = (
        (year(dob_a) == year(dob_b))
        & (month(dob_a) == dayofmonth(dob_b))
        & (dayofmonth(dob_a) == month(dob_b))
    )
    fuzzy_levels_by_field = {
        "name": {},
        "given": {
            "initial": is_initial_of(a, b) | is_initial_of(b, a),
            "typo": is_typo("given"),
        },
        "family": {"typo": is_typo("family")},
        "gender": {},
        "birth_date": {"swapped": day_and_month_swapped, "one_part": equal_parts == 2},
    }
    indicators = []
    for field, fuzzy_levels in fuzzy_levels_by_field.items():
        levels = {
            "equal": a[field] == b[field],
            **fuzzy_levels,
            "different": a[field] != b[field],
        }
        outcome = first_matching_condition(levels, otherwise="missing")
        indicators += [(outcome == level).cast("double") for level in levels]
    return array(*indicators)
