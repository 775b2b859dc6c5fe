"""Drift detection: fit a baseline for each source and score its deliveries against it.

A delivery's profile holds the proportions of missing values, date formats, genders and age groups.
Scores account for both sampling variance, which is higher in small deliveries, and variance between
senders. Ten unusual rows in a small delivery therefore raise no alert, and a two-percentage-point
shift in a very large one does so only if deliveries are otherwise consistent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from rollbook.functions.codes import map_gender_code
from rollbook.functions.dates import (
    BIRTH_DATE_FORMATS,
    DAY_FIRST,
    age_in_years,
    parse_date,
)
from rollbook.functions.rules import first_matching_condition
from rollbook.functions.text import is_blank
from rollbook.operators.skew import join_lookup
from rollbook.quality.gates import DELIVERY_KEYS
from rollbook.workspace import materialize

# Patterns seen in less than this fraction of a source's deliveries are excluded from the baseline.
COMMON_SHARE_THRESHOLD = 0.1
ALERT_THRESHOLD = 4.5
# Cap each delivery's weight at this row count so that no single delivery dominates the baseline.
FULL_WEIGHT_ROWS = 100

_FEATURE_KEYS = ["source", "feature"]


def profile_deliveries(records: DataFrame) -> DataFrame:
    """Count the matching (`hits`) and applicable (`trials`) rows per delivery and `feature`."""
    dob = col("dob")
    gender = col("gender")
    age = col("age")
    dob_format = col("form")
    format_matches = {fmt.name: fmt.matches(dob) for fmt in BIRTH_DATE_FORMATS}
    format_matches["year_last"] = DAY_FIRST.matches(dob)
    features = {
        "null_id": col("user_id").isNull(),
        "blank_name": is_blank(col("name")),
        "null_dob": dob.isNull(),
        "invalid_dob": when(
            dob.isNotNull(), age.isNull() & (dob_format != "year_last")
        ),
        **{
            f"{name}_dob": when(dob.isNotNull(), dob_format == name)
            for name in format_matches
        },
        "other_gender": gender.isNull(),
        "female": gender == "F",
        "up_to_18": age <= 18,
        "over_40": age > 40,
        "over_64": age > 64,
        "implausible_age": ~age.between(0, 110),
    }
    feature_counts = [
        struct(
            lit(name).alias("feature"),
            count_if(name).alias("hits"),
            count(name).alias("trials"),
        )
        for name in features
    ]
    return (
        records.withColumns(
            {"birth_date": parse_date(dob), "gender": map_gender_code(gender)}
        )
        .withColumn(
            "age", age_in_years(col("birth_date"), col("exported_at").cast("date"))
        )
        .withColumn("form", first_matching_condition(format_matches, otherwise="other"))
        .withColumns(features)
        .groupBy(*DELIVERY_KEYS)
        .agg(count("*").alias("row_count"), array(*feature_counts).alias("tallies"))
        .select(*DELIVERY_KEYS, "row_count", inline("tallies"))
        .filter(col("trials") > 0)
    )


def fit_baseline(profiles: DataFrame) -> DataFrame:
    """Estimate the baseline proportion (`usual_share`) and its `spread` per source and feature.

    The spread is the beta-binomial overdispersion between deliveries: 0 if proportions differ only
    by sampling noise, and 1 if each delivery's proportion is 0 or 1, as with a sender's date format.
    """
    hits, trials = col("hits"), col("trials")
    weight = least(trials - 1, lit(FULL_WEIGHT_ROWS))

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    mean_share = weighted_mean(_share())
    excess_variance = (
        weighted_mean(_share() * (hits - 1) / (trials - 1)) - mean_share * mean_share
    )
    overdispersion = greatest(
        try_divide(excess_variance, mean_share * (1 - mean_share)), lit(0.0)
    )

    grouped_inliers = _remove_outliers(profiles.filter(trials > 1)).groupBy(
        *_FEATURE_KEYS
    )
    return materialize(
        grouped_inliers.agg(
            mean_share.alias("usual_share"), overdispersion.alias("spread")
        )
    )


def score_deliveries(profiles: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return each delivery's highest absolute z-score and the feature that produced it."""
    feature_score = struct(
        F.round(_z_score(), 6).alias("anomaly_score"),
        col("feature").alias("top_feature"),
        _share().alias("share"),
        F.round("usual_share", 6).alias("usual_share"),
    )
    return (
        join_lookup(profiles, baseline, _FEATURE_KEYS)
        .groupBy(*DELIVERY_KEYS, "row_count")
        .agg(
            F.max(feature_score).alias("worst"),
            count_if(_z_score() > ALERT_THRESHOLD).alias("drifting"),
        )
        .select(
            *DELIVERY_KEYS,
            "row_count",
            "worst.*",
            col("drifting").alias("drifting_features"),
            (col("drifting") > 0).alias("is_anomalous"),
        )
    )


def _share() -> Column:
    return col("hits") / col("trials")


def _remove_outliers(profiles: DataFrame) -> DataFrame:
    """Drop proportions far outside the central percentile range for their source and feature."""
    bounds = percentile_approx(
        _share(), [COMMON_SHARE_THRESHOLD, 1 - COMMON_SHARE_THRESHOLD]
    )
    bounds_df = profiles.groupBy(*_FEATURE_KEYS).agg(
        bounds[0].alias("low"), bounds[1].alias("high")
    )
    low = _anscombe_transform(col("low"))
    high = _anscombe_transform(col("high"))
    margin = (high - low) / 2 + 2 * sqrt(_sampling_variance())
    is_inlier = _anscombe_transform(_share()).between(low - margin, high + margin)
    return join_lookup(profiles, materialize(bounds_df), _FEATURE_KEYS).filter(
        is_inlier
    )


def _anscombe_transform(share: Column) -> Column:
    """Apply Anscombe's arcsine transform, so sampling variance depends only on the trial count."""
    trials = col("trials")
    return 2 * asin(sqrt((share * trials + 3 / 8) / (trials + 3 / 4)))


def _sampling_variance() -> Column:
    return 1 / (col("trials") + 1 / 2)


def _z_score() -> Column:
    deviation = F.abs(
        _anscombe_transform(_share()) - _anscombe_transform(col("usual_share"))
    )
    return coalesce(deviation / sqrt(_sampling_variance() + col("spread")), lit(0.0))
