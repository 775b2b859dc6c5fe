"""DuckDB SQL equivalents of the layer queries."""

from rollbook.functions.sql import (
    TIME_PATTERN,
    RUN_TIME,
    UNIONED_SOURCES,
    age,
    birth_date,
    folded,
    gender_code,
    latest_per_user,
    format_stored_date,
    parse_strict_timestamp,
)


def build_raw_sql(records: str, run_time: str = RUN_TIME, keep: str = "") -> str:
    """Build the RAW query over unioned records; `keep` is appended to the select list."""
    return f"""
        SELECT user_id, name, {gender_code("gender")} AS gender, {format_stored_date("born")} AS dob,
               city, email, country, {age("born", run_time)} AS age,
               {run_time} AS load_timestamp {keep}
        FROM (SELECT *, {birth_date("dob")} AS born FROM {records})
    """


def build_final_sql(
    csv_table: str,
    sheet_table: str,
    run_time: str = RUN_TIME,
    name_expr: str = "coalesce(c.name, s.name)",
    on: str = "c.user_id = s.user_id",
) -> str:
    """Build the FINAL query over two sources, aliased as `c` and `s` in `name_expr` and `on`."""
    return f"""
        SELECT user_id, name, email, {gender_code("gender")} AS gender,
               {format_stored_date("born")} AS dob, {age("born", run_time)} AS age,
               {run_time} AS load_timestamp
        FROM (
            SELECT c.user_id, {name_expr} AS name, s.email, coalesce(c.gender, s.gender) AS gender,
                   {birth_date("coalesce(c.dob, s.dob)")} AS born
            FROM {csv_table} c JOIN {sheet_table} s ON {on}
        )
        WHERE {age("born", run_time)} > 18
    """


RAW_LAYER = build_raw_sql(UNIONED_SOURCES)

FINAL_LAYER = build_final_sql("csv_users", "sheet_users")

FINAL_LATEST = build_final_sql(
    latest_per_user("csv_users"), latest_per_user("sheet_users")
)

FINAL_OTHER_LAYOUT = f"""
    SELECT user_id, name, email, gender, {format_stored_date("born")} AS dob, {age("born")} AS age,
           {RUN_TIME} AS load_timestamp
    FROM (
        SELECT user_id, coalesce(b.name, s.name) AS name, coalesce(b.email, s.email) AS email,
               {gender_code("s.gender")} AS gender,
               coalesce(CAST(b.dob AS DATE), {birth_date("s.dob")}) AS born
        FROM branch_users b JOIN sheet_users s USING (user_id)
    )
    WHERE {age("born")} > 18
"""

FINAL_NULL_KEYS_MATCHED = f"""
    SELECT gender, age, count(user_id) AS keyed_rows, count(*) - count(user_id) AS null_key_rows
    FROM ({build_final_sql("csv_users", "sheet_users", on="c.user_id IS NOT DISTINCT FROM s.user_id")})
    GROUP BY gender, age
"""

JOINED_SOURCES = """
    SELECT user_id, c.row_id AS row_id_src_csv, c.name AS name_src_csv,
           c.gender AS gender_src_csv, c.dob AS dob_src_csv, city,
           s.row_id AS row_id_src_xlsx, s.name AS name_src_xlsx,
           s.gender AS gender_src_xlsx, s.dob AS dob_src_xlsx, email, country
    FROM csv_users c JOIN sheet_users s USING (user_id)
"""

UNION_MIXED_TYPES = f"""
    SELECT source, user_id, name, gender, dob, city, email, country, NULL AS phone, NULL AS age
    FROM {UNIONED_SOURCES}
    UNION ALL
    SELECT 'branch', user_id, name, NULL, strftime(dob, '%Y-%m-%dT%H:%M:%S'), NULL, email, NULL,
           phone, CASE WHEN isfinite(age) THEN age END
    FROM branch_users
"""

_LOAD_TIME = parse_strict_timestamp(
    "load_timestamp", rf"\d{{4}}-\d\d-\d\d {TIME_PATTERN}", "%Y-%m-%d %H:%M:%S"
)

CONFORM_SCHEMA = f"""
    SELECT user_id, name, CAST(NULL AS VARCHAR) AS gender, {format_stored_date("dob")} AS dob,
           CAST(NULL AS VARCHAR) AS city, email, CAST(NULL AS VARCHAR) AS country,
           TRY_CAST(round(age) AS BIGINT) AS age, {_LOAD_TIME} AS load_timestamp
    FROM branch_users
"""

CUSTOM_RULE = f"""
    SELECT source, row_id, gender AS gender_text, {gender_code("gender")} AS gender_code
    FROM {UNIONED_SOURCES}
"""

RUN_CLOCK_ZONES = " UNION ALL ".join(
    f"""
    SELECT '{zone}' AS zone_name, TIMESTAMP '{local_time}' AS load_timestamp,
           '{local_time}' AS load_text, CAST(TIMESTAMP '{local_time}' AS DATE) AS processing_date,
           count(*) AS final_rows
    FROM ({build_final_sql("csv_users", "sheet_users", f"TIMESTAMP '{local_time}'")})
    """
    for zone, local_time in (
        ("UTC", "2026-02-09 10:30:00"),
        ("Pacific/Kiritimati", "2026-02-10 00:30:00"),
        ("Pacific/Pago_Pago", "2026-02-08 23:30:00"),
    )
)

LAYER_COUNTS = f"""
    SELECT 'RAW' AS layer, count(*) AS row_count FROM ({RAW_LAYER})
    UNION ALL
    SELECT 'FINAL', count(*) FROM ({FINAL_LAYER})
"""

FINAL_FIELD_SOURCES = " UNION ALL ".join(f"""
    SELECT '{name}' AS field_name,
           CASE WHEN c.{name} IS NOT NULL THEN 'csv'
                WHEN s.{name} IS NOT NULL THEN 'sheet' ELSE 'neither' END AS supplied_by,
           count(*) AS final_rows
    FROM csv_users c JOIN sheet_users s USING (user_id)
    WHERE {age(birth_date("coalesce(c.dob, s.dob)"))} > 18 GROUP BY supplied_by
    """ for name in ("name", "gender", "dob"))

CLEANSING_TRACE = f"""
    SELECT source, row_id, gender AS gender_text, {folded("gender")} AS gender_spelling,
           {gender_code("gender")} AS gender_code, dob AS dob_text, born AS birth_date,
           {format_stored_date("born")} AS stored_dob, {age("born")} AS age,
           coalesce(age > 18, false) AS is_adult
    FROM (SELECT *, {birth_date("dob")} AS born FROM {UNIONED_SOURCES})
"""
