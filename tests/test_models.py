"""Tests for the trained models: holdout accuracy and absence of data leakage.

All people and deliveries generated by these tests are synthetic.
"""

import random
from collections import Counter
from datetime import date, datetime
from itertools import product

import pytest

from rollbook.functions import sql
from rollbook.matching import queries
from rollbook.matching.link_model import AgreementPattern, LinkModel
from rollbook.matching.people import MATCH_FIELDS, with_match_fields
from rollbook.matching.unsupervised import find_best_matches, count_agreements
from rollbook.quality.queries import delivery_anomaly_scores
from tests.support.frames import bag, make_df, run_sql
from tests.support.tables import GUEST_USER_ID, generate_edge_case_tables, write_tables

PEOPLE_SCHEMA = (
    "row_id bigint, given string, family string, gender string, birth_date date"
)
LABELLED_PAIRS_SQL = f"""
    SELECT pair_id, csv_row_id, sheet_row_id, same_person, s.user_id AS sheet_user,
           coalesce({sql.folded("c.name")} = {sql.folded("s.name")}, false) AS equal_names
    FROM match_labels
    JOIN csv_users c ON c.row_id = csv_row_id JOIN sheet_users s ON s.row_id = sheet_row_id
"""


def test_match_fields_normalize_source_formats(spark):
    raw_rows = [
        (" D'Nörth,  ADA", "f ", " 13/3/1990"),
        ("Ada d'north", "Female", "3/13/1990"),
        ("test", "Unknown", "1900-01-01"),
    ]
    people_df = with_match_fields(
        make_df(spark, "name string, gender string, dob string", raw_rows)
    )
    expected = [("ada", "d north", "F", date(1990, 3, 13))] * 2 + [(None,) * 4]
    assert bag(people_df.select(*MATCH_FIELDS)) == bag(expected)


def test_classifier_beats_exact_name_baseline_on_holdout(spark, medium_dir):
    pairs = {
        row["pair_id"]: row
        for row in run_sql(LABELLED_PAIRS_SQL, medium_dir).to_pylist()
    }
    scored = queries.match_classifier(spark, medium_dir).collect()
    assert sorted(row.pair_id for row in scored) == sorted(pairs)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    holdout = [row for row in scored if row.split_name == "test"]
    correct = sum(row.predicted == row.same_person for row in holdout)
    assert correct > sum(
        pairs[row.pair_id]["equal_names"] == row.same_person for row in holdout
    )
    assert correct / len(holdout) > 0.93


def test_scores_ignore_test_labels_and_user_ids(spark, odd_dir, tmp_path):
    tables = generate_edge_case_tables()
    tables["csv_users"] = [
        {**row, "user_id": 1} for row in reversed(tables["csv_users"])
    ]
    tables["match_labels"] = [
        (*pair, label if pair[0] % 5 or label is None else not label)
        for *pair, label in tables["match_labels"]
    ]
    before, after = (
        sorted(
            queries.match_classifier(spark, data_dir)
            .select("pair_id", "score")
            .collect()
        )
        for data_dir in (odd_dir, write_tables(tmp_path, tables))
    )
    assert before == after
    assert len(before) == run_sql(LABELLED_PAIRS_SQL, odd_dir).num_rows


def test_classifier_handles_single_class_labels(spark, tmp_path):
    tables = generate_edge_case_tables() | {
        "match_labels": [(1, 1, 1, True), (2, 2, 2, None)]
    }
    scored = queries.match_classifier(spark, write_tables(tmp_path, tables)).collect()
    assert len(scored) == 2 and all(0 < row.score < 1 for row in scored)


def generate_random_people(rng, count):
    choices = [
        [None, "al", "amy", "emy", "bo", "el"],
        ["x", "y", "z"],
        [None, "F", "M"],
    ]
    choices += [[None, *(date(1990, 1, day) for day in range(1, 5))]]
    people = [[row_id, *map(rng.choice, choices)] for row_id in range(count)]
    return [
        (row_id, given, given and family, *rest)
        for row_id, given, family, *rest in people
    ]


def compute_agreement(a, b):
    given, family, gender, birth_date = (
        "missing" if None in (x, y) else "equal" if x == y else "different"
        for x, y in zip(a[1:], b[1:])
    )
    given = "initial" if given == "different" and a[1][0] == b[1][0] else given
    given = (
        "typo"
        if given == "different" and len(a[1]) > 2 and a[1][1:] == b[1][1:]
        else given
    )
    return AgreementPattern(given, family, birth_date, gender)


def test_agreement_counts_match_brute_force(spark):
    left = generate_random_people(random.Random(1), 90)
    right = generate_random_people(random.Random(2), 70)
    counts = count_agreements(
        make_df(spark, PEOPLE_SCHEMA, left), make_df(spark, PEOPLE_SCHEMA, right)
    )
    assert counts == Counter(compute_agreement(a, b) for a, b in product(left, right))


def test_best_matches_agree_with_brute_force(spark):
    left = generate_random_people(random.Random(3), 90)
    right = generate_random_people(random.Random(4), 25)
    weights = {"different": -1.3, "initial": 0.7, "typo": 1.9, "equal": 3.1}
    features = {
        feature
        for a, b in product(left, right)
        for feature in compute_agreement(a, b).clues()
    }
    model = LinkModel(
        -5,
        {feature: sum(map(weights.get, feature[1].split("+"))) for feature in features},
    )
    best_weights = {
        a[0]: max(model.weight(compute_agreement(a, b)) for b in right) for a in left
    }
    matches = find_best_matches(
        make_df(spark, PEOPLE_SCHEMA, left), make_df(spark, PEOPLE_SCHEMA, right), model
    ).collect()
    assert {row.row_id: row.match_weight for row in matches} == {
        row_id: weight for row_id, weight in best_weights.items() if weight >= 5
    }
    for row in matches:
        assert (
            model.weight(compute_agreement(left[row.row_id], right[row.partner_id]))
            == row.match_weight
        )
        assert row.suspected_twin == (row.given_agreement == "different")
    assert {row.given_agreement for row in matches} >= {"typo", "different"}


def test_unsupervised_links_agree_with_withheld_ids_and_labels(spark, medium_dir):
    csv_ids, sheet_ids = (
        dict(list(bag(run_sql(f"SELECT row_id, user_id FROM {name}", medium_dir))))
        for name in ("csv_users", "sheet_users")
    )
    links = queries.match_without_labels(spark, medium_dir).collect()
    linked_user_ids = {row.csv_row_id: sheet_ids[row.sheet_row_id] for row in links}
    # The guest account is shared by many people, so its ID cannot serve as ground truth.
    id_matches = [
        csv_ids[row_id] == user_id
        for row_id, user_id in linked_user_ids.items()
        if user_id is not None and csv_ids[row_id] not in (None, GUEST_USER_ID)
    ]
    assert sum(id_matches) / len(id_matches) > 0.9
    pairs = run_sql(LABELLED_PAIRS_SQL, medium_dir).to_pylist()
    recall_hits = [
        linked_user_ids.get(pair["csv_row_id"]) == sheet_ids[pair["sheet_row_id"]]
        for pair in pairs
        if pair["same_person"] and sheet_ids[pair["sheet_row_id"]] is not None
    ]
    assert sum(recall_hits) / len(recall_hits) > 0.85


def test_unsupervised_linkage_handles_edge_case_rows(spark, odd_dir):
    links = queries.match_without_labels(spark, odd_dir).collect()
    assert len({row.csv_row_id for row in links}) == len(links)
    assert all(0.5 <= row.match_probability <= 1 for row in links)


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_country_imputation_predicts_most_frequent_training_code_per_city(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    users = run_sql(
        f"""
        SELECT user_id, nullif({sql.folded("city")}, '') AS city, country_code
        FROM {sql.latest_per_user("csv_users")} LEFT JOIN {sql.latest_per_user("sheet_users")} USING (user_id)
        LEFT JOIN country_codes ON spelling = {sql.folded("country")}
        """,
        data_dir,
    )
    counts_by_city = {None: Counter()}
    for user_id, city, code in bag(users):
        for city_key in {None, city} if code and user_id % 5 else ():
            counts_by_city.setdefault(city_key, Counter())[code] += 1

    predictions = {
        row.user_id: row
        for row in queries.country_imputation(spark, data_dir).collect()
    }
    assert len(predictions) == users.num_rows
    correct = baseline_correct = 0
    for user_id, city, code in bag(users):
        row, counts = predictions[user_id], counts_by_city.get(
            city, counts_by_city[None]
        )
        split = "unlabelled" if code is None else "train" if user_id % 5 else "test"
        assert (row.split_name, row.known_code) == (
            split,
            code,
        ) and 0 < row.confidence <= 1
        assert counts[row.predicted_code] == max(counts.values())
        if split == "test":
            correct += row.predicted_code == code
            is_known_city = city is not None and city in counts_by_city
            baseline_correct += (
                is_known_city and max(sorted(counts), key=counts.get) == code
            )
    assert tables == "odd_dir" or correct >= baseline_correct


def test_anomaly_scores_flag_injected_drift_but_not_common_date_format(spark, tmp_path):
    rng, rows = random.Random(6), []
    for delivery_id in range(120):
        separator = "/" if delivery_id % 4 == 0 else "-"
        for _ in range(200 if delivery_id < 4 else rng.choice([2, 30, 200])):
            year = (
                rng.randint(2009, 2020) if delivery_id == 1 else rng.randint(1945, 2015)
            )
            rows.append(
                {
                    "delivery_id": delivery_id,
                    "user_id": (
                        None
                        if rng.random() < (0.25 if delivery_id == 2 else 0.02)
                        else 1
                    ),
                    "name": "Ada",
                    "gender": (
                        "f"
                        if rng.random() < (0.9 if delivery_id == 3 else 0.5)
                        else "m"
                    ),
                    "dob": f"{year}{separator}1{separator}2",
                    "exported_at": datetime(2026, 1, 5),
                }
            )
    scores = delivery_anomaly_scores(
        spark, write_tables(tmp_path, {"csv_users": rows})
    ).collect()
    assert len(scores) == 120
    flagged = {row.delivery_id: row.top_feature for row in scores if row.is_anomalous}
    assert flagged == {1: "up_to_18", 2: "null_id", 3: "female"}


def test_anomaly_scores_cover_all_edge_case_deliveries(spark, odd_dir):
    scores_df = delivery_anomaly_scores(spark, odd_dir).filter(
        "anomaly_score between 0 and 1000"
    )
    row_counts_sql = (
        f"SELECT source, delivery_id, count(*) FROM {sql.UNIONED_SOURCES} GROUP BY ALL"
    )
    assert bag(scores_df.select("source", "delivery_id", "row_count")) == bag(
        run_sql(row_counts_sql, odd_dir)
    )
