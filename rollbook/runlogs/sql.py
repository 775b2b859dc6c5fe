"""DuckDB SQL equivalents of the run-log reports."""

from rollbook.functions.sql import TIME_PATTERN, parse_strict_timestamp

_LOGGED_AT = parse_strict_timestamp(
    "left(line_text, 23)",
    rf"\d{{4}}-\d\d-\d\d {TIME_PATTERN},\d{{3}}",
    "%Y-%m-%d %H:%M:%S,%g",
)
_COUNT_PATTERN = r"(\d{1,18})"
_FAILURE_PATTERN = "(?s)(setup|extract|raw|final|connect|load|close) failed: .*"

LOG_PARSE = rf"""
    WITH entries AS (
        SELECT DISTINCT log_id, line_no, {_LOGGED_AT} AS logged_at,
               regexp_extract(line_text, '(?s)^.{{23}} \| ([A-Z]+) \| (.*)', 1) AS log_level,
               regexp_extract(line_text, '(?s)^.{{23}} \| ([A-Z]+) \| (.*)', 2) AS message
        FROM run_logs
    ), counted AS (
        SELECT *,
               TRY_CAST(regexp_extract(message, '^raw ok \| Rows: {_COUNT_PATTERN}$', 1)
                        || regexp_extract(message, '^load ok \| RAW: {_COUNT_PATTERN}, FINAL: {_COUNT_PATTERN}$', 1)
                        AS BIGINT) AS raw_rows,
               TRY_CAST(regexp_extract(message, '^final ok \| Rows: {_COUNT_PATTERN}$', 1)
                        || regexp_extract(message, '^load ok \| RAW: {_COUNT_PATTERN}, FINAL: {_COUNT_PATTERN}$', 2)
                        AS BIGINT) AS final_rows,
               CASE WHEN regexp_full_match(message, '{_FAILURE_PATTERN}') THEN 'failed'
                    WHEN message IN ('setup ok', 'extract ok', 'connect ok', 'close ok')
                      OR coalesce(raw_rows, final_rows) IS NOT NULL THEN 'ok' END AS outcome
        FROM entries WHERE logged_at IS NOT NULL AND log_level <> ''
    )
    SELECT log_id, line_no, logged_at, log_level, message,
           CASE WHEN outcome IS NOT NULL THEN split_part(message, ' ', 1) END AS stage,
           outcome, raw_rows, final_rows
    FROM counted
"""

ERROR_DIGEST = f"""
    WITH failures AS (
        SELECT *, regexp_replace(
                   regexp_replace(message[length(stage) + 10:], $$'[^']*'$$, $$'?'$$, 'g'),
                   '0[xX][0-9a-fA-F]+|[0-9]+', '#', 'g'
               ) AS masked
        FROM ({LOG_PARSE}) WHERE outcome = 'failed'
    ), texts AS (
        SELECT stage, masked, count(*) AS n FROM failures GROUP BY ALL
    ), kinds AS (
        SELECT t.stage, t.masked, first(k.masked ORDER BY k.n DESC, k.masked) AS error_kind
        FROM texts t JOIN texts k
          ON t.stage = k.stage AND starts_with(t.masked || ' ', k.masked || ' ')
        GROUP BY ALL
    )
    SELECT stage, error_kind, count(*) AS failure_count, count(DISTINCT log_id) AS log_count,
           min(logged_at) AS first_at, max(logged_at) AS last_at
    FROM failures JOIN kinds USING (stage, masked) GROUP BY stage, error_kind
"""

_STAGE_ENTRIES = f"(SELECT * FROM ({LOG_PARSE}) WHERE stage IS NOT NULL)"


def _first_ok_count_sql(stage: str, count_column: str) -> str:
    return f"first({count_column} ORDER BY line_no) FILTER (stage = '{stage}' AND outcome = 'ok')"


RUN_SUMMARY = f"""
    WITH assigned AS (
        SELECT *, max(CASE WHEN stage = 'setup' THEN line_no END)
                  OVER (PARTITION BY log_id ORDER BY line_no) AS start_line
        FROM {_STAGE_ENTRIES}
    ), runs AS (
        SELECT log_id, start_line, first(logged_at ORDER BY line_no) AS started_at,
               last(logged_at ORDER BY line_no) AS ended_at,
               first(stage ORDER BY line_no) FILTER (outcome = 'failed') AS failed_stage,
               {_first_ok_count_sql("raw", "raw_rows")} AS built_raw,
               {_first_ok_count_sql("final", "final_rows")} AS built_final,
               {_first_ok_count_sql("load", "raw_rows")} AS written_raw,
               {_first_ok_count_sql("load", "final_rows")} AS written_final
        FROM assigned WHERE start_line IS NOT NULL GROUP BY log_id, start_line
    )
    SELECT log_id, start_line, started_at, epoch_ms(ended_at) - epoch_ms(started_at) AS duration_ms,
           CASE WHEN failed_stage IS NOT NULL THEN 'failed'
                WHEN written_raw IS NOT NULL THEN 'ok' ELSE 'incomplete' END AS status,
           failed_stage, built_raw AS raw_rows, built_final AS final_rows,
           CASE WHEN built_raw IS NOT NULL AND built_final IS NOT NULL AND written_raw IS NOT NULL
                THEN built_raw = written_raw AND built_final = written_final END AS counts_agree
    FROM runs
"""

STAGE_DURATIONS = f"""
    WITH timed AS (
        SELECT *, epoch_ms(logged_at)
                  - lag(epoch_ms(logged_at)) OVER (PARTITION BY log_id ORDER BY line_no) AS ms
        FROM {_STAGE_ENTRIES}
    )
    SELECT stage, CAST(date_trunc('month', logged_at) AS DATE) AS month_start,
           count(*) AS entry_count, count(*) FILTER (outcome = 'failed') AS failed_count,
           CAST(sum(ms) AS BIGINT) AS total_ms,
           list(ms ORDER BY ms)[(count(*) * 50 + 99) // 100] AS median_ms,
           list(ms ORDER BY ms)[(count(*) * 95 + 99) // 100] AS p95_ms
    FROM timed WHERE stage <> 'setup' AND ms >= 0 GROUP BY stage, month_start
"""

FAILURE_STREAKS = f"""
    WITH marked AS (
        SELECT *, count(*) FILTER (status = 'ok') OVER log AS good_runs,
               lead(started_at) OVER log AS next_start
        FROM ({RUN_SUMMARY}) WINDOW log AS (PARTITION BY log_id ORDER BY start_line)
    ), streaks AS (
        SELECT log_id, min(start_line) AS start_line,
               first(started_at ORDER BY start_line) AS started_at, count(*) AS run_count,
               count(*) FILTER (status = 'failed') AS failed_runs,
               last(next_start ORDER BY start_line) AS recovered_at
        FROM marked WHERE status <> 'ok' GROUP BY log_id, good_runs
    )
    SELECT *, epoch_ms(recovered_at) - epoch_ms(started_at) AS outage_ms FROM streaks
"""

ROW_COUNT_ANOMALIES = f"""
    WITH judged AS (
        SELECT log_id, start_line, started_at, raw_rows,
               list_sort(list(raw_rows) OVER recent)[3] AS usual_rows
        FROM ({RUN_SUMMARY}) WHERE status = 'ok' AND raw_rows IS NOT NULL
        WINDOW recent AS (
            PARTITION BY log_id ORDER BY start_line ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
        )
        QUALIFY count(*) OVER recent = 5
    )
    SELECT *, CASE WHEN raw_rows < usual_rows THEN 'drop' ELSE 'jump' END AS direction
    FROM judged WHERE 2 * raw_rows < usual_rows OR raw_rows > 2 * usual_rows
"""
