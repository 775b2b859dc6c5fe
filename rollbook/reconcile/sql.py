"""DuckDB SQL equivalents of the reconciliation queries."""

from rollbook.functions.sql import (
    UNIONED_SOURCES,
    birth_date,
    folded,
    gender_code,
    latest_per_user,
    format_stored_date,
    trim_whitespace,
)
from rollbook.plans.sql import FINAL_LATEST


def _normalized_fields_sql(table: str) -> str:
    return f"""(
        UNPIVOT (
            SELECT user_id, nullif({folded("name")}, '') AS name,
                   nullif({gender_code("gender")}, 'O') AS gender,
                   {format_stored_date(birth_date("dob"))} AS dob
            FROM {latest_per_user(table)}
        ) ON name, gender, dob INTO NAME field_name VALUE normalized
    )"""


def _best_value_sql(value: str, predicate: str | None = None) -> str:
    predicate = predicate or f"{trim_whitespace(value)} <> ''"
    return f"first({value} ORDER BY source, exported_at DESC, row_id DESC) FILTER ({predicate})"


FIELD_CONFLICTS = f"""
    SELECT user_id, field_name, c.normalized AS csv_value, s.normalized AS sheet_value
    FROM {_normalized_fields_sql("csv_users")} c JOIN {_normalized_fields_sql("sheet_users")} s
    USING (user_id, field_name)
    WHERE c.normalized <> s.normalized
"""

GOLDEN_RECORD = f"""
    SELECT user_id, {_best_value_sql("name")} AS name,
           coalesce({_best_value_sql("code", "code <> 'O'")}, 'O') AS gender,
           {format_stored_date(_best_value_sql("born", "born IS NOT NULL"))} AS dob, {_best_value_sql("city")} AS city,
           {_best_value_sql("email")} AS email, {_best_value_sql("country")} AS country,
           {_best_value_sql("source", "born IS NOT NULL")} AS dob_source
    FROM (
        SELECT *, {gender_code("gender")} AS code, {birth_date("dob")} AS born
        FROM {UNIONED_SOURCES}
    )
    WHERE user_id IS NOT NULL GROUP BY user_id
"""

ASOF_RECONCILE = """
    SELECT c.row_id, c.user_id, s.row_id AS sheet_row_id, coalesce(c.name, s.name) AS name,
           s.email, s.country
    FROM csv_users c
    LEFT JOIN sheet_users s ON s.user_id = c.user_id AND s.exported_at <= c.exported_at
    QUALIFY row_number() OVER (PARTITION BY c.row_id ORDER BY s.exported_at DESC, s.row_id DESC) = 1
"""

UPCOMING_ELIGIBLE = f"""
    SELECT *, CASE WHEN strftime(birth_date, '%m-%d') = '02-29'
                   THEN make_date(year(birth_date) + 19, 3, 1)
                   ELSE CAST(birth_date + INTERVAL 19 YEAR AS DATE) END AS eligible_on
    FROM (
        SELECT user_id, email, {birth_date("coalesce(c.dob, s.dob)")} AS birth_date
        FROM {latest_per_user("csv_users")} c JOIN {latest_per_user("sheet_users")} s USING (user_id)
    )
    WHERE eligible_on BETWEEN DATE '2026-02-10' AND DATE '2027-12-31'
"""

DEMOGRAPHICS_CUBE = f"""
    WITH users AS (
        SELECT coalesce(country_code, 'ZZ') AS code, f.gender AS sex, age,
               CASE WHEN age >= 65 THEN '65+' WHEN age >= 45 THEN '45-64'
                    WHEN age >= 30 THEN '30-44' ELSE '19-29' END AS band
        FROM ({FINAL_LATEST}) f JOIN {latest_per_user("sheet_users")} s USING (user_id)
        LEFT JOIN country_codes ON spelling = {folded("s.country")}
    )
    SELECT coalesce(code, 'ALL') AS country_code, coalesce(sex, 'ALL') AS gender,
           coalesce(band, 'ALL') AS age_band, count(*) AS user_count, avg(age) AS mean_age
    FROM users GROUP BY CUBE (code, sex, band) HAVING count(*) > 0
"""
