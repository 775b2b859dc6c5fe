"""DuckDB SQL queries that reproduce the output tables of the jobs."""

from rollbook.functions.sql import (
    RUN_TIME,
    UNIONED_SOURCES,
    age,
    birth_date,
    gender_code,
    parse_stored_date,
    format_stored_date,
)
from rollbook.plans.sql import (
    FINAL_LATEST,
    FINAL_LAYER,
    RAW_LAYER,
    build_final_sql,
    build_raw_sql,
)

WAREHOUSE_LOAD = f"""
    SELECT 'RAW' AS layer, * FROM ({RAW_LAYER})
    UNION ALL BY NAME
    SELECT 'FINAL' AS layer, * FROM ({FINAL_LAYER})
"""

_LOADED = """(
    SELECT 'RAW' AS layer, * FROM loaded_raw
    UNION ALL BY NAME
    SELECT 'FINAL' AS layer, * FROM loaded_final
)"""

CONNECTOR_LOAD = f"SELECT * FROM {_LOADED} UNION ALL SELECT * FROM ({WAREHOUSE_LOAD})"

LOAD_ROLLBACK = f"""
    SELECT layer,
           load_timestamp IN ('2025-06-01 02:07:45.003120', '2025-07-15 02:00:04') AS archived,
           * EXCLUDE (layer)
    FROM {_LOADED}
"""

DEPARTED_USER_ERASURE = f"""
    SELECT * FROM {_LOADED}
    WHERE user_id IS NULL
       OR user_id IN (SELECT user_id FROM csv_users UNION SELECT user_id FROM sheet_users)
"""

FINAL_UPSERT = f"""
    WITH incoming AS ({FINAL_LATEST})
    SELECT * FROM incoming
    UNION ALL
    SELECT * FROM loaded_final ANTI JOIN incoming USING (user_id)
"""

FINAL_CHANGE_SET = f"""
    WITH stored AS (
        SELECT * FROM loaded_final
        WHERE user_id IS NOT NULL
          AND load_timestamp = (SELECT max(load_timestamp) FROM loaded_final)
    ), compared AS (
        SELECT user_id, n.name, n.email, n.gender, n.dob,
               CASE WHEN count(o.user_id) = 0 THEN 'insert'
                    WHEN count(n.user_id) = 0 THEN 'delete' ELSE 'update' END AS change_kind,
               concat_ws(',',
                   CASE WHEN bool_or(o.name IS DISTINCT FROM n.name) THEN 'name' END,
                   CASE WHEN bool_or(o.email IS DISTINCT FROM n.email) THEN 'email' END,
                   CASE WHEN bool_or(o.gender IS DISTINCT FROM n.gender) THEN 'gender' END,
                   CASE WHEN bool_or(o.dob IS DISTINCT FROM n.dob) THEN 'dob' END) AS differing
        FROM stored o FULL JOIN ({FINAL_LATEST}) n USING (user_id)
        GROUP BY ALL
    )
    SELECT user_id, change_kind,
           CASE WHEN change_kind = 'update' THEN differing END AS changed_columns,
           name, email, gender, dob
    FROM compared WHERE change_kind <> 'update' OR differing <> ''
"""

USER_HISTORY = f"""
    WITH sightings AS (
        SELECT user_id, exported_at, name, {gender_code("gender")} AS gender,
               {format_stored_date(birth_date("dob"))} AS dob, city
        FROM csv_users WHERE user_id IS NOT NULL
        QUALIFY row_id = max(row_id) OVER (PARTITION BY user_id, exported_at)
    ), changes AS (
        SELECT * FROM sightings
        WINDOW w AS (PARTITION BY user_id ORDER BY exported_at)
        QUALIFY [name, gender, dob, city] IS DISTINCT FROM lag([name, gender, dob, city]) OVER w
    )
    SELECT user_id, row_number() OVER w AS version_no, name, gender, dob, city,
           exported_at AS valid_from, lead(exported_at) OVER w AS valid_to
    FROM changes WINDOW w AS (PARTITION BY user_id ORDER BY exported_at)
"""

RAW_DAY_RELOAD = f"""
    WITH stamped AS (
        SELECT *, CAST(exported_at AS DATE) AS export_date,
               CASE WHEN max(received_at) OVER (PARTITION BY export_date) < TIMESTAMP '2026-01-15'
                    THEN TIMESTAMP '2026-01-15' ELSE {RUN_TIME} END AS run_time
        FROM {UNIONED_SOURCES}
    )
    SELECT export_date, count(*) AS row_count, load_timestamp,
           CAST(coalesce(sum(age), 0) AS BIGINT) AS age_sum
    FROM ({build_raw_sql("stamped", "run_time", keep=", export_date")})
    GROUP BY export_date, load_timestamp
"""

FINAL_BACKFILL = " UNION ALL ".join(
    build_final_sql(
        f"(SELECT * FROM csv_users WHERE received_at < {run_time})",
        f"(SELECT * FROM sheet_users WHERE received_at < {run_time})",
        run_time,
    )
    for run_time in ("TIMESTAMP '2025-12-09'", "TIMESTAMP '2026-01-09'", RUN_TIME)
)

RERUN_CLEANUP = """
    SELECT user_id, name, gender, dob, city, email, country,
           max(age) FILTER (load_timestamp = newest) AS age, min(load_timestamp) AS first_loaded,
           max(load_timestamp) AS last_loaded, count(*) AS copies
    FROM (
        SELECT *, max(load_timestamp)
                  OVER (PARTITION BY user_id, name, gender, dob, city, email, country) AS newest
        FROM loaded_raw
    )
    GROUP BY ALL
"""

AGE_REFRESH = f"""
    SELECT user_id, name, email, gender, dob, coalesce({age("born")}, age) AS age, load_timestamp
    FROM (SELECT *, {parse_stored_date("dob")} AS born FROM loaded_final)
"""
