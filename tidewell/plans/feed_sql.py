"""DuckDB statements of what the feed and events queries return.

Each constant is a complete query over views named after the tables
(``feed_lines``, ``saved_totals``, ``events``).  They restate the rules in
plain SQL, with whole-input windows where the Spark plans use distributed
scans, so the tests can compare the two.
"""

READ_LINES_SQL = r"""
SELECT seq, regexp_replace(value, '\r$', '') AS line FROM feed_lines
"""

RECORDS_CTE = r"""
WITH lines AS (SELECT seq, regexp_replace(value, '\r$', '') AS line FROM feed_lines),
fields AS (SELECT seq, line, string_split(line, ',') AS f FROM lines),
checked AS (
  SELECT seq, line, f[1] AS word,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ts_ms,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS cnt,
         len(f) AS n, f
  FROM fields),
records AS (SELECT seq, word, ts_ms, cnt FROM checked WHERE n >= 3 AND ts_ms IS NOT NULL AND cnt IS NOT NULL)
"""

CLASSIFIED_CTE = RECORDS_CTE + r""",
marked AS (
  SELECT *, ts_ms - (((ts_ms % 3000) + 3000) % 3000) AS window_start_ms,
         max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ms
  FROM records),
classified AS (
  SELECT *, CASE WHEN watermark_ms IS NULL OR watermark_ms < window_start_ms + 2999 THEN 'on_time'
                 WHEN watermark_ms < window_start_ms + 3999 THEN 'late' ELSE 'dropped' END AS status
  FROM marked)
"""

PARSE_RECORDS_SQL = RECORDS_CTE + "SELECT seq, word, ts_ms, cnt FROM records"

PARSE_REJECTS_SQL = RECORDS_CTE + r"""
SELECT seq, line, CASE
  WHEN line = '' THEN 'empty line'
  WHEN n < 3 THEN 'missing field'
  WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') THEN 'timestamp is not an integer'
  WHEN TRY_CAST(f[2] AS BIGINT) IS NULL THEN 'timestamp out of 64-bit range'
  WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+') THEN 'count is not an integer'
  ELSE 'count out of 32-bit range' END AS reason
FROM checked WHERE NOT (n >= 3 AND ts_ms IS NOT NULL AND cnt IS NOT NULL)
"""

FORMAT_RECORDS_SQL = RECORDS_CTE + r"""
SELECT seq, 'WordWithCount{word=''' || word || ''', count=' || cnt || ',sum=null,timestamp=' || ts_ms || '}' AS text
FROM records
"""

LOG_SINK_SQL = RECORDS_CTE + r"""
SELECT seq, '================value=WordWithCount{word=''' || word || ''', count=' || cnt
            || ',sum=null,timestamp=' || ts_ms || '}' AS line
FROM records
"""

TRACK_WATERMARK_SQL = CLASSIFIED_CTE + "SELECT seq, word, ts_ms, watermark_ms FROM classified"

TUMBLING_WINDOWS_SQL = CLASSIFIED_CTE + r"""
SELECT seq, word, ts_ms, window_start_ms, window_start_ms + 3000 AS window_end_ms,
       strftime(make_timestamp(window_start_ms * 1000), '%Y-%m-%d %H:%M:%S.%g') AS start_text,
       strftime(make_timestamp((window_start_ms + 3000) * 1000), '%Y-%m-%d %H:%M:%S.%g') AS end_text
FROM classified
"""

CLASSIFY_LATENESS_SQL = CLASSIFIED_CTE + """
SELECT seq, word, ts_ms, cnt, window_start_ms, watermark_ms, status FROM classified
"""

DROPPED_RECORDS_SQL = CLASSIFIED_CTE + """
SELECT seq, word, ts_ms, cnt, window_start_ms, watermark_ms FROM classified WHERE status = 'dropped'
"""

KEY_TOTALS_SQL = RECORDS_CTE + """
SELECT word, count(*) AS records, CAST(sum(cnt) AS BIGINT) AS total FROM records GROUP BY word
"""

WINDOW_SUM_SQL = CLASSIFIED_CTE + """
SELECT word, window_start_ms, window_start_ms + 3000 AS window_end_ms, CAST(sum(cnt) AS BIGINT) AS total,
       arg_min(ts_ms, seq) AS first_ts_ms
FROM classified GROUP BY word, window_start_ms
"""

WINDOW_SUM_WRAPPED_SQL = CLASSIFIED_CTE + """
SELECT word, window_start_ms, window_start_ms + 3000 AS window_end_ms,
       CAST((((CAST(sum(cnt) AS HUGEINT) + 2147483648) % 4294967296 + 4294967296) % 4294967296) - 2147483648 AS INTEGER) AS total,
       arg_min(ts_ms, seq) AS first_ts_ms
FROM classified GROUP BY word, window_start_ms
"""

FIELD_SUM_SQL = CLASSIFIED_CTE + """
SELECT word, window_start_ms, CAST(sum(cnt) AS BIGINT) AS cnt, arg_min(ts_ms, seq) AS ts_ms
FROM classified GROUP BY word, window_start_ms
"""

_CHUNKS = RECORDS_CTE + """,
numbered AS (SELECT *, (row_number() OVER (PARTITION BY word ORDER BY seq) - 1) AS position,
                    count(*) OVER (PARTITION BY word) AS n_word FROM records),
chunks AS (SELECT word, CAST(position // 3 AS BIGINT) AS chunk, count(*) AS n, CAST(sum(cnt) AS BIGINT) AS total,
                  arg_min(ts_ms, seq) AS first_ts_ms, max(seq) AS last_seq
           FROM numbered GROUP BY word, position // 3)
"""

COUNT_WINDOW_SUM_SQL = _CHUNKS + "SELECT word, chunk, total, first_ts_ms, last_seq FROM chunks WHERE n = 3"

FIELD_SUM_COUNT_SQL = _CHUNKS + "SELECT word, chunk, total AS cnt, first_ts_ms AS ts_ms FROM chunks WHERE n = 3"

PENDING_COUNT_WINDOWS_SQL = _CHUNKS + """
SELECT word, count(*) AS pending_records, CAST(sum(cnt) AS BIGINT) AS pending_total, min(seq) AS first_pending_seq
FROM numbered WHERE position >= n_word - (n_word % 3) GROUP BY word
"""

_RUNNING = RECORDS_CTE + """,
running AS (SELECT seq, word, cnt, CAST(sum(cnt) OVER (PARTITION BY word ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total,
                   ts_ms FROM records)
"""

RUNNING_SUM_SQL = _RUNNING + "SELECT seq, word, cnt, total, ts_ms FROM running"

RUNNING_SUM_WRAPPED_SQL = _RUNNING + """
SELECT seq, word, cnt, CAST(((((total + 2147483648) % 4294967296) + 4294967296) % 4294967296) - 2147483648 AS INTEGER) AS total,
       ts_ms FROM running
"""

RENDER_RUNNING_RESULTS_SQL = _RUNNING + r"""
SELECT seq, 'WordWithCount{word=''' || word || ''', count=' || cnt || ',sum=' || total || ',timestamp=' || ts_ms || '}' AS text
FROM running
"""

RESUME_TOTALS_SQL = _RUNNING + """
SELECT r.seq, r.word, r.cnt, CAST(r.total + coalesce(s.total, 0) AS BIGINT) AS total, r.ts_ms
FROM running r LEFT JOIN saved_totals s ON r.word = s.word
"""

TOTALS_AS_OF_SQL = RECORDS_CTE + """
SELECT word, CAST(sum(cnt) AS BIGINT) AS total, count(*) AS records, max(seq) AS last_seq
FROM records WHERE seq <= (SELECT floor((min(seq) + max(seq)) / 2) FROM feed_lines) GROUP BY word
"""

_UPDATES = CLASSIFIED_CTE + """,
accepted AS (SELECT * FROM classified WHERE status <> 'dropped'),
on_time AS (SELECT word, window_start_ms, CAST(sum(cnt) AS BIGINT) AS total, arg_min(ts_ms, seq) AS first_ts_ms
            FROM accepted WHERE status = 'on_time' GROUP BY word, window_start_ms),
closers AS (SELECT w.window_start_ms, (SELECT min(r.seq) FROM records r WHERE r.ts_ms >= w.window_start_ms + 2999) AS emit_seq
            FROM (SELECT DISTINCT window_start_ms FROM on_time) w),
late AS (SELECT word, window_start_ms, status, seq,
                CAST(sum(cnt) OVER (PARTITION BY word, window_start_ms ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total,
                first_value(ts_ms) OVER (PARTITION BY word, window_start_ms ORDER BY seq ROWS UNBOUNDED PRECEDING) AS first_ts_ms
         FROM accepted),
updates AS (
  SELECT o.word, o.window_start_ms, o.window_start_ms + 3000 AS window_end_ms, o.total, o.first_ts_ms,
         'on_time' AS status, c.emit_seq
  FROM on_time o JOIN closers c USING (window_start_ms)
  UNION ALL
  SELECT word, window_start_ms, window_start_ms + 3000, total, first_ts_ms, 'late', seq FROM late WHERE status = 'late')
"""

WINDOW_UPDATES_SQL = _UPDATES + "SELECT * FROM updates"

RENDER_WINDOW_RESULTS_SQL = _UPDATES + r"""
SELECT word, window_start_ms, emit_seq,
       'WordWithCount{word=''' || word || ''', count=' || total || ',sum=null,timestamp=' || first_ts_ms || '}' AS text,
       strftime(make_timestamp(window_start_ms * 1000), '%Y-%m-%d %H:%M:%S.%g') AS start_text,
       strftime(make_timestamp(window_end_ms * 1000), '%Y-%m-%d %H:%M:%S.%g') AS end_text
FROM updates
"""

WINDOW_JOB_SQL = _UPDATES + r"""
SELECT word, window_start_ms, emit_seq, status,
       '================value=WordWithCount{word=''' || word || ''', count=' || total || ',sum=null,timestamp='
         || first_ts_ms || '}' AS line
FROM updates
"""

WINDOW_FINAL_TOTALS_SQL = CLASSIFIED_CTE + """
SELECT word, window_start_ms, window_start_ms + 3000 AS window_end_ms, CAST(sum(cnt) AS BIGINT) AS total,
       arg_min(ts_ms, seq) AS first_ts_ms,
       max(CASE WHEN status = 'on_time' THEN 1 ELSE 0 END) + sum(CASE WHEN status = 'late' THEN 1 ELSE 0 END) AS emissions
FROM classified WHERE status <> 'dropped' GROUP BY word, window_start_ms
"""

LATENESS_SUMMARY_SQL = CLASSIFIED_CTE + """
SELECT word, window_start_ms,
       sum(CASE WHEN status = 'on_time' THEN 1 ELSE 0 END) AS on_time_records,
       sum(CASE WHEN status = 'late' THEN 1 ELSE 0 END) AS late_records,
       sum(CASE WHEN status = 'dropped' THEN 1 ELSE 0 END) AS dropped_records,
       CAST(coalesce(sum(CASE WHEN status = 'dropped' THEN cnt END), 0) AS BIGINT) AS dropped_total
FROM classified GROUP BY word, window_start_ms
"""

KEY_RECONCILIATION_SQL = CLASSIFIED_CTE + """
SELECT word, CAST(sum(cnt) AS BIGINT) AS input_total,
       CAST(coalesce(sum(CASE WHEN status <> 'dropped' THEN cnt END), 0) AS BIGINT) AS accepted_total,
       CAST(coalesce(sum(CASE WHEN status = 'dropped' THEN cnt END), 0) AS BIGINT) AS dropped_total,
       count(DISTINCT CASE WHEN status <> 'dropped' THEN window_start_ms END) AS windows
FROM classified GROUP BY word
"""

RUNNING_JOB_SQL = _RUNNING + r"""
SELECT seq, word, cnt, total, ts_ms,
       '================value=WordWithCount{word=''' || word || ''', count=' || cnt || ',sum=' || total
         || ',timestamp=' || ts_ms || '}' AS line
FROM running
"""

FINAL_KEY_STATE_SQL = RECORDS_CTE + """
SELECT word, CAST(sum(cnt) AS BIGINT) AS total, max(seq) AS last_seq FROM records GROUP BY word
"""

# The events table reshaped into records; ids may repeat, so order is (seq, word, cnt).
_EVENTS = """
WITH records AS (
  SELECT event_id AS seq, event_type AS word,
         1704067200000 + event_id * 100 - CASE WHEN event_id % 7 = 0 THEN (event_id * 7919) % 5000 ELSE 0 END AS ts_ms,
         CAST(floor(value) AS INTEGER) AS cnt
  FROM events
  WHERE event_type IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
    AND floor(value) BETWEEN -2147483648 AND 2147483647),
classified AS (
  SELECT *, CASE WHEN watermark_ms IS NULL OR watermark_ms < window_start_ms + 2999 THEN 'on_time'
                 WHEN watermark_ms < window_start_ms + 3999 THEN 'late' ELSE 'dropped' END AS status
  FROM (SELECT *, ts_ms - (((ts_ms % 3000) + 3000) % 3000) AS window_start_ms,
               max(ts_ms) OVER (ORDER BY seq, word, cnt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ms
        FROM records))
"""

EVENTS_WINDOW_SUM_SQL = _EVENTS + """
SELECT word, window_start_ms, window_start_ms + 3000 AS window_end_ms, CAST(sum(cnt) AS BIGINT) AS total,
       arg_min(ts_ms, (seq, word, cnt)) AS first_ts_ms
FROM classified GROUP BY word, window_start_ms
"""

EVENTS_LATENESS_SUMMARY_SQL = _EVENTS + """
SELECT status, count(*) AS records, CAST(sum(cnt) AS BIGINT) AS total FROM classified GROUP BY status
"""

EVENTS_RUNNING_SUM_SQL = _EVENTS + """
SELECT seq, word, cnt, CAST(sum(cnt) OVER (PARTITION BY word ORDER BY seq, cnt ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total,
       ts_ms FROM records
"""

EVENTS_COUNT_WINDOW_SUM_SQL = _EVENTS + """
SELECT word, chunk, total, first_ts_ms, last_seq FROM (
  SELECT word, CAST(position // 3 AS BIGINT) AS chunk, count(*) AS n, CAST(sum(cnt) AS BIGINT) AS total,
         arg_min(ts_ms, (seq, cnt)) AS first_ts_ms, max(seq) AS last_seq
  FROM (SELECT *, row_number() OVER (PARTITION BY word ORDER BY seq, cnt) - 1 AS position FROM records)
  GROUP BY word, position // 3)
WHERE n = 3
"""

EVENTS_WINDOW_UPDATES_SQL = _EVENTS + """,
accepted AS (SELECT * FROM classified WHERE status <> 'dropped'),
on_time AS (SELECT word, window_start_ms, CAST(sum(cnt) AS BIGINT) AS total, arg_min(ts_ms, (seq, word, cnt)) AS first_ts_ms
            FROM accepted WHERE status = 'on_time' GROUP BY word, window_start_ms),
closers AS (SELECT w.window_start_ms, (SELECT min(r.seq) FROM records r WHERE r.ts_ms >= w.window_start_ms + 2999) AS emit_seq
            FROM (SELECT DISTINCT window_start_ms FROM on_time) w),
late AS (SELECT word, window_start_ms, status, seq,
                CAST(sum(cnt) OVER (PARTITION BY word, window_start_ms ORDER BY seq, cnt ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total,
                first_value(ts_ms) OVER (PARTITION BY word, window_start_ms ORDER BY seq, cnt ROWS UNBOUNDED PRECEDING) AS first_ts_ms
         FROM accepted)
SELECT o.word, o.window_start_ms, o.window_start_ms + 3000 AS window_end_ms, o.total, o.first_ts_ms, 'on_time' AS status, c.emit_seq
FROM on_time o JOIN closers c USING (window_start_ms)
UNION ALL
SELECT word, window_start_ms, window_start_ms + 3000, total, first_ts_ms, 'late', seq FROM late WHERE status = 'late'
"""

ARRIVAL_LATENESS_SQL = CLASSIFIED_CTE + """
SELECT date_trunc('hour', f.received_at) AS arrival_period, count(*) AS records,
       sum(CASE WHEN status = 'on_time' THEN 1 ELSE 0 END) AS on_time,
       sum(CASE WHEN status = 'late' THEN 1 ELSE 0 END) AS late,
       sum(CASE WHEN status = 'dropped' THEN 1 ELSE 0 END) AS dropped,
       max(CASE WHEN watermark_ms - ts_ms > 0 THEN watermark_ms - ts_ms END) AS max_behind_ms
FROM classified c JOIN feed_lines f USING (seq)
GROUP BY 1
"""

WORD_SESSIONS_SQL = RECORDS_CTE + r""",
marked AS (
  SELECT *, ts_ms::HUGEINT - lag(ts_ms) OVER (PARTITION BY word ORDER BY ts_ms, seq) <= 30000 AS goes_on FROM records),
numbered AS (
  SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY word ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT word, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS records, sum(cnt)::BIGINT AS total
FROM numbered GROUP BY word, session
"""
