"""DuckDB SQL equivalents of the rule-based record linkage queries."""

from rollbook.functions.sql import birth_date, edit_distance, folded


def _select_people(table: str) -> str:
    return f"""(
        SELECT row_id, user_id, {folded("name")} AS spelling, {birth_date("dob")} AS born
        FROM {table} WHERE spelling <> ''
    )"""


KEYLESS_ROW_LINKS = f"""
    WITH candidates AS (
        SELECT c.row_id, s.user_id, {edit_distance("c.spelling", "s.spelling")} AS distance
        FROM {_select_people("csv_users")} c JOIN {_select_people("sheet_users")} s USING (born)
        WHERE c.user_id IS NULL AND s.user_id IS NOT NULL
          AND abs(length(c.spelling) - length(s.spelling)) <= 2
        QUALIFY distance = min(distance) OVER (PARTITION BY c.row_id)
    )
    SELECT row_id, min(user_id) AS user_id, CAST(distance AS INTEGER) AS edit_distance,
           count(DISTINCT user_id) AS tied_users
    FROM candidates WHERE distance <= 2 GROUP BY row_id, distance
"""

IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE uses AS (
        SELECT DISTINCT user_id, {folded("email")} AS address
        FROM (SELECT user_id, email FROM sheet_users UNION SELECT user_id, email FROM branch_users)
        WHERE user_id IS NOT NULL
    ), counting AS (
        SELECT * FROM uses WHERE regexp_full_match(address, '[^@]+@[^@]+')
        QUALIFY count(*) OVER (PARTITION BY address) <= 20
    ), links AS MATERIALIZED (
        SELECT a.user_id, b.user_id AS other FROM counting a JOIN counting b USING (address)
    ), reached(origin, user_id) AS (
        SELECT user_id, user_id FROM uses
        UNION
        SELECT origin, other FROM reached JOIN links USING (user_id)
    )
    SELECT origin AS user_id, min(user_id) AS cluster_id, count(*) AS cluster_size
    FROM reached GROUP BY origin
"""
