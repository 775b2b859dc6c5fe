"""DuckDB SQL equivalents of the data quality reports."""

from rollbook.functions.sql import (
    RUN_DATE,
    UNIONED_SOURCES,
    age,
    birth_date,
    edit_distance,
    folded,
    gender_code,
    parse_stored_date,
    parse_strict_timestamp,
    trim_whitespace,
)
from rollbook.schemas import CSV_FIELDS, SHEET_FIELDS

_SOURCES_WITH_BIRTH_DATE = (
    f"(SELECT *, {birth_date('dob')} AS born FROM {UNIONED_SOURCES})"
)

SOURCE_VALIDATION = f"""
    SELECT source, row_id, user_id,
           concat_ws(',',
               CASE WHEN user_id IS NULL THEN 'no_id' END,
               CASE WHEN name IS NULL OR {trim_whitespace("name")} = '' THEN 'no_name' END,
               CASE WHEN dob IS NULL THEN 'no_dob' WHEN born IS NULL THEN 'bad_dob'
                    WHEN born > {RUN_DATE} THEN 'future_dob' END) AS reasons
    FROM {_SOURCES_WITH_BIRTH_DATE} WHERE reasons <> ''
"""

DELIVERY_QUALITY_GATE = f"""
    SELECT *, null_id_rows * 10 <= row_count
              AND greatest(no_date_rows, other_gender_rows) * 2 <= row_count AS passed
    FROM (
        SELECT source, delivery_id, count(*) AS row_count,
               count(*) - count(user_id) AS null_id_rows, count(*) - count(born) AS no_date_rows,
               count(*) FILTER ({gender_code("gender")} = 'O') AS other_gender_rows
        FROM {_SOURCES_WITH_BIRTH_DATE} GROUP BY source, delivery_id
    )
"""

RESENT_DELIVERIES = f"""
    WITH deliveries AS (
        SELECT source, delivery_id, count(*) AS row_count, min(received_at) AS received_at,
               list_sort(list([CAST(user_id AS VARCHAR), name, gender, dob, city, email, country]))
               AS content
        FROM {UNIONED_SOURCES} GROUP BY source, delivery_id
    )
    SELECT source, delivery_id,
           first_value(delivery_id) OVER (
               PARTITION BY source, content ORDER BY received_at, delivery_id
           ) AS first_delivery_id,
           row_count
    FROM deliveries QUALIFY delivery_id <> first_delivery_id
"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""(
    WITH top AS (
        SELECT {name} AS value, count(*) AS n FROM {source}_users WHERE {name} IS NOT NULL
        GROUP BY value ORDER BY n DESC, value LIMIT 1
    )
    SELECT '{source}' AS source, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count,
           count(*) FILTER ({trim_whitespace(name)} = '') AS blank_count,
           count(DISTINCT {name}) AS distinct_count,
           CAST(max(length({name})) AS INTEGER) AS max_length,
           (SELECT value FROM top) AS top_value, coalesce((SELECT n FROM top), 0) AS top_count
    FROM {source}_users
    )"""
    for source, names in (("csv", CSV_FIELDS), ("sheet", SHEET_FIELDS))
    for name in names
)

GENDER_SPELLINGS = f"""
    SELECT source, spelling, gender_code, count(*) AS row_count,
           count(*) / sum(count(*)) OVER (PARTITION BY source) AS row_share
    FROM (
        SELECT source, coalesce({folded("gender")}, '') AS spelling,
               {gender_code("gender")} AS gender_code
        FROM {UNIONED_SOURCES}
    )
    GROUP BY source, spelling, gender_code
"""

DOB_FORMAT_CENSUS = f"""
    SELECT source,
           regexp_replace(regexp_replace(dob, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS shape,
           count(*) AS row_count, count(born) AS valid_rows,
           CAST(min(year(born)) AS INTEGER) AS earliest_year,
           CAST(max(year(born)) AS INTEGER) AS latest_year
    FROM {_SOURCES_WITH_BIRTH_DATE} WHERE dob IS NOT NULL GROUP BY source, shape
"""

DUPLICATE_KEYS = f"""
    SELECT source, user_id, count(*) AS row_count, count(DISTINCT delivery_id) AS delivery_count,
           count(DISTINCT [name, gender, dob, city, email, country]) AS variant_count
    FROM {UNIONED_SOURCES} WHERE user_id IS NOT NULL
    GROUP BY source, user_id HAVING count(*) > 1
"""

JOIN_FANOUT = """
    SELECT coalesce(c.n, 0) AS csv_rows, coalesce(s.n, 0) AS sheet_rows, count(*) AS user_count,
           min(user_id) AS least_user_id, CAST(coalesce(sum(c.n * s.n), 0) AS BIGINT) AS joined_rows
    FROM (SELECT user_id, count(*) AS n FROM csv_users GROUP BY user_id) c
    FULL JOIN (SELECT user_id, count(*) AS n FROM sheet_users GROUP BY user_id) s USING (user_id)
    WHERE user_id IS NOT NULL GROUP BY csv_rows, sheet_rows
"""

UNMATCHED_RECORDS = f"""
    SELECT source, row_id, user_id, name,
           CASE WHEN user_id IS NULL THEN 'no_id' ELSE 'no_partner' END AS reason
    FROM {UNIONED_SOURCES}
    ANTI JOIN (SELECT user_id FROM csv_users INTERSECT SELECT user_id FROM sheet_users)
    USING (user_id)
"""

FINAL_DROP_REASONS = f"""
    WITH pairs AS (
        SELECT user_id, c.row_id AS csv_row, s.row_id AS sheet_row,
               c.row_id IS NOT NULL AND s.row_id IS NOT NULL AS is_pair,
               {birth_date("coalesce(c.dob, s.dob)")} AS born, {birth_date("s.dob")} AS sheet_born
        FROM csv_users c FULL JOIN sheet_users s USING (user_id) WHERE user_id IS NOT NULL
    )
    SELECT user_id, count(*) FILTER (is_pair) AS pair_count,
           count(*) FILTER (is_pair AND {age("born")} > 18) AS final_rows,
           CASE WHEN count(sheet_row) = 0 THEN 'csv_only' WHEN count(csv_row) = 0 THEN 'sheet_only'
                WHEN final_rows > 0 THEN 'kept' WHEN count(born) > 0 THEN 'under_age'
                WHEN count(sheet_born) > 0 THEN 'hidden_dob' ELSE 'no_dob' END AS outcome
    FROM pairs GROUP BY user_id
"""

PARSE_DATE_FIRST_FORMAT = f"""
    WITH formed AS (
        SELECT *, CASE WHEN born IS NULL OR dob LIKE '%T%' THEN 'any'
                       WHEN dob LIKE '%/%' THEN 'slash' ELSE 'dash' END AS form
        FROM {_SOURCES_WITH_BIRTH_DATE} WHERE source = 'csv'
    ), guessed AS (
        SELECT *, first_value(form) OVER (PARTITION BY delivery_id ORDER BY dob IS NULL, row_id)
                  AS guessed_form
        FROM formed
    )
    SELECT row_id, delivery_id, guessed_form,
           CASE WHEN form IN ('any', guessed_form) OR guessed_form = 'any' THEN born END
           AS birth_date,
           born IS NOT NULL AND birth_date IS NULL AS lost
    FROM guessed
"""

_YEAR_LAST_PATTERN = r"\d\d?/\d\d?/\d{4}"

DOB_DAY_MONTH_REPAIR = f"""
    WITH readings AS (
        SELECT row_id, delivery_id,
               CAST({parse_strict_timestamp("dob", _YEAR_LAST_PATTERN, "%d/%m/%Y")} AS DATE) AS by_day,
               CAST({parse_strict_timestamp("dob", _YEAR_LAST_PATTERN, "%m/%d/%Y")} AS DATE) AS by_month
        FROM csv_users WHERE regexp_full_match(dob, '{_YEAR_LAST_PATTERN}')
    ), votes AS (
        SELECT *, count(by_day) FILTER (by_month IS NULL) OVER delivery AS day_votes,
               count(by_month) FILTER (by_day IS NULL) OVER delivery AS month_votes
        FROM readings WINDOW delivery AS (PARTITION BY delivery_id)
    )
    SELECT row_id, delivery_id,
           CASE WHEN day_votes > month_votes THEN 'day_first'
                WHEN day_votes < month_votes THEN 'month_first'
                ELSE 'unknown' END AS delivery_order,
           CASE WHEN by_day IS NULL THEN by_month
                WHEN by_month IS NULL OR by_month = by_day OR day_votes > month_votes THEN by_day
                WHEN day_votes < month_votes THEN by_month END AS birth_date
    FROM votes
"""

SWAPPED_COLUMN_REPAIR = f"""
    SELECT source, row_id, delivery_id, user_id, {gender_code("dob")} AS gender_code,
           {birth_date("gender")} AS birth_date
    FROM {_SOURCES_WITH_BIRTH_DATE}
    WHERE born IS NULL AND birth_date IS NOT NULL
       OR {gender_code("gender")} = 'O' AND {gender_code("dob")} <> 'O'
"""

COUNTRY_STANDARDIZE = f"""
    SELECT row_id, user_id, country, coalesce(country_code, 'ZZ') AS country_code,
           spelling IS NOT NULL AS matched
    FROM sheet_users LEFT JOIN country_codes ON spelling = {folded("country")}
"""

COUNTRY_LIST_GAPS = f"""
    WITH unlisted AS (
        SELECT {folded("country")} AS spelling, count(*) AS row_count FROM sheet_users
        WHERE spelling <> '' AND spelling NOT IN (SELECT spelling FROM country_codes)
        GROUP BY spelling
    ), plausible AS MATERIALIZED (
        SELECT u.spelling, c.spelling AS candidate, country_code
        FROM unlisted u JOIN country_codes c ON abs(length(u.spelling) - length(c.spelling)) <= 2
    )
    SELECT spelling, row_count,
           CASE WHEN count(DISTINCT country_code) = 1 THEN min(country_code) END AS suggested_code
    FROM unlisted
    LEFT JOIN (
        SELECT * FROM plausible
        WHERE {edit_distance("spelling", "candidate")} <= least(2, length(candidate) // 2 - 1)
    ) USING (spelling)
    GROUP BY spelling, row_count
"""

CITY_SPELLING_REPAIR = f"""
    WITH spellings AS (
        SELECT {folded("city")} AS spelling, count(*) AS row_count
        FROM csv_users WHERE spelling <> '' GROUP BY spelling
    ), plausible AS MATERIALIZED (
        SELECT rare.spelling, common.spelling AS candidate, common.row_count AS candidate_rows
        FROM spellings rare JOIN spellings common ON common.row_count >= 10 * rare.row_count
        WHERE abs(length(rare.spelling) - length(common.spelling)) <= 1
    )
    SELECT spelling, row_count,
           coalesce(first(candidate ORDER BY candidate_rows DESC, candidate), spelling)
           AS standard_spelling
    FROM spellings
    LEFT JOIN (SELECT * FROM plausible WHERE {edit_distance("spelling", "candidate")} = 1)
    USING (spelling)
    GROUP BY spelling, row_count
"""

LOAD_RECONCILIATION = """
    SELECT load_timestamp, coalesce(r.n, 0) AS raw_rows, coalesce(f.n, 0) AS final_rows,
           coalesce(o.n, 0) AS orphan_rows,
           CASE WHEN raw_rows = 0 THEN 'raw_missing' WHEN final_rows = 0 THEN 'final_missing'
                WHEN orphan_rows > 0 THEN 'orphans' ELSE 'ok' END AS status
    FROM (SELECT load_timestamp, count(*) AS n FROM loaded_raw GROUP BY ALL) r
    FULL JOIN (SELECT load_timestamp, count(*) AS n FROM loaded_final GROUP BY ALL) f
    USING (load_timestamp)
    LEFT JOIN (
        SELECT load_timestamp, count(user_id) AS n
        FROM loaded_final
        ANTI JOIN (SELECT load_timestamp, user_id FROM loaded_raw GROUP BY ALL HAVING count(*) > 1)
        USING (load_timestamp, user_id)
        GROUP BY ALL
    ) o USING (load_timestamp)
"""

FINAL_TABLE_CHECK = f"""
    SELECT user_id, gender, dob, age, load_timestamp,
           concat_ws(',',
               CASE WHEN user_id IS NULL THEN 'no_id' END,
               CASE WHEN coalesce(gender, '') NOT IN ('M', 'F', 'O') THEN 'bad_gender' END,
               CASE WHEN born IS NULL THEN 'bad_dob' END,
               CASE WHEN coalesce(age, 0) <= 18 THEN 'not_adult' END,
               CASE WHEN age <> {age("born", "load_timestamp")} THEN 'wrong_age' END) AS reasons
    FROM (SELECT *, {parse_stored_date("dob")} AS born FROM loaded_final) WHERE reasons <> ''
"""

LOAD_CHURN = """
    WITH numbered AS (
        SELECT DISTINCT load_timestamp, user_id, dense_rank() OVER (ORDER BY load_timestamp) AS no
        FROM loaded_final
    ), steps AS (
        SELECT *, lag(no) OVER w AS last_no, lead(no) OVER w AS next_no
        FROM numbered WINDOW w AS (PARTITION BY user_id ORDER BY no)
    )
    SELECT load_timestamp, count(user_id) AS user_count,
           count(user_id) FILTER (last_no IS NULL) AS new_users,
           count(user_id) FILTER (last_no < no - 1) AS returned_users,
           lag(count(user_id) FILTER (next_no IS DISTINCT FROM no + 1), 1, 0)
           OVER (ORDER BY load_timestamp) AS lost_users
    FROM steps GROUP BY load_timestamp
"""

_TRUST_ITERATION_CTES = "".join(f""", trust_{step + 1} AS MATERIALIZED (
        SELECT source, delivery_id, count(*) AS claim_count, avg(belief) AS trust
        FROM (
            SELECT source, delivery_id, sum(trust) OVER (PARTITION BY user_id, born)
                                        / sum(trust) OVER (PARTITION BY user_id) AS belief
            FROM claims JOIN trust_{step} USING (source, delivery_id)
        )
        GROUP BY source, delivery_id
    )""" for step in range(10))

DELIVERY_TRUST = f"""
    WITH claims AS MATERIALIZED (
        SELECT DISTINCT source, delivery_id, user_id, born
        FROM {_SOURCES_WITH_BIRTH_DATE} WHERE user_id IS NOT NULL AND born IS NOT NULL
        QUALIFY count(DISTINCT (source, delivery_id)) OVER (PARTITION BY user_id) > 1
    ), trust_0 AS (
        SELECT DISTINCT source, delivery_id, CAST(1 AS DOUBLE) AS trust FROM claims
    ){_TRUST_ITERATION_CTES}
    SELECT * FROM trust_10
"""
