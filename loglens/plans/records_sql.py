"""Shared pieces of the DuckDB statements that state what jobs return.

The statements beside each job run over views named after the warehouse tables. DuckDB's regular
expressions are RE2, not Java, so the default line layout is restated in RE2
terms: ``\\s`` becomes Java's whitespace set (which includes the vertical
tab) and ``.`` becomes "anything but a Java line terminator".
"""

# Default line layout in RE2 syntax, anchored at the line start.
LINE_PATTERN_RE2 = (
    r"^(\d{2}:\d{2}:\d{2}\.\d{3})[\t\n\x0B\f\r ]\[([^\]]*)\][\t\n\x0B\f\r ]([\w]+)[\t\n\x0B\f\r ]+"
    r"([A-Z][A-Za-z\.]+)\$[\t\n\x0B\f\r ]-[\t\n\x0B\f\r ]([^\n\r\x{85}\x{2028}\x{2029}]*)"
)

# Distinct cleaned lines and the records parsed from them.
RECORDS_CTE = f"""
lines AS (
  SELECT file_id, line_no, max(host) AS host, min(received_at) AS first_received_at,
         count(*) AS copies,
         regexp_replace(regexp_replace(any_value(value), '^\\x{{FEFF}}', ''), '\\r$', '') AS value
  FROM log_lines GROUP BY file_id, line_no
),
records AS (
  SELECT file_id, line_no, host, first_received_at,
         regexp_extract(value, '{LINE_PATTERN_RE2}', 1) AS log_time,
         regexp_extract(value, '{LINE_PATTERN_RE2}', 2) AS thread,
         regexp_extract(value, '{LINE_PATTERN_RE2}', 3) AS level,
         regexp_extract(value, '{LINE_PATTERN_RE2}', 4) AS logger,
         regexp_extract(value, '{LINE_PATTERN_RE2}', 5) AS message
  FROM lines WHERE regexp_matches(value, '{LINE_PATTERN_RE2}')
),
measured AS (
  SELECT *, substr(log_time, 1, 2) AS hour,
         regexp_matches(message, '[\\w]+') AS matches,
         regexp_matches(log_time, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\\.[0-9]{{3}}$') AS valid_clock,
         CAST(length(message) + length(regexp_replace(message, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) AS BIGINT) AS length
  FROM records
)
"""

# One row per listed file with its path, host and the date in its file name.
FILES_CTE = """
files AS (
  SELECT file_id, file_path, file_host,
         try_strptime(regexp_extract(regexp_extract(file_path, '[^/]*$'), '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d')::DATE AS log_date
  FROM (SELECT file_id, min(file_path) AS file_path, max(host) AS file_host FROM log_files GROUP BY file_id)
)
"""

# Records with a valid clock in listed files, with event time and host (file's, else line's).
TIMED_CTE = """
timed AS (
  SELECT m.*, f.log_date, coalesce(f.file_host, m.host) AS ev_host,
         f.log_date + CAST(m.log_time AS TIME) AS event_time
  FROM measured m JOIN files f USING (file_id)
  WHERE m.valid_clock AND f.log_date IS NOT NULL
)
"""

# Current state of each analysis run from its status log.
RUN_STATES_CTE = """
run_rows AS (SELECT DISTINCT run_id, setting_id, host, output_path, status, updated_at, resumed_from FROM analysis_runs),
run_states AS (
  SELECT run_id, max(host) AS host, max(setting_id) AS setting_id,
         arg_max(status, (updated_at, status <> 'RUNNING')) AS status,
         min(updated_at) AS started_at,
         arg_max(updated_at, (updated_at, status <> 'RUNNING')) AS last_at,
         max(resumed_from) AS resumed_from
  FROM run_rows GROUP BY run_id
),
runs AS (
  SELECT run_id, host, setting_id, status, started_at,
         CASE WHEN status <> 'RUNNING' THEN last_at END AS finished_at, resumed_from
  FROM run_states
)
"""

# Each file's place by its latest listing: host (else the first one on its lines) and the date in its name.
PLACES_CTE = """
listings AS (
  SELECT file_id, arg_max({'host': host, 'path': file_path}, (discovered_at, coalesce(host, ''), file_path)) AS latest
  FROM log_files GROUP BY file_id
),
places AS (
  SELECT file_id, coalesce(l.latest.host, h.host) AS host,
         try_strptime(regexp_extract(regexp_extract(l.latest.path, '[^/]*$'), '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d')::DATE AS log_date
  FROM listings l FULL JOIN (SELECT file_id, min(host) AS host FROM log_lines GROUP BY file_id) h USING (file_id)
)
"""
