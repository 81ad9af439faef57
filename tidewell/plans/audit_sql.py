"""DuckDB statements of what the audit queries return; see :mod:`tidewell.plans.feed_sql`."""

from tidewell.plans.feed_sql import CLASSIFIED_CTE, RECORDS_CTE

WORD_CASE_VARIANTS_SQL = RECORDS_CTE + r""",
totals AS (SELECT word, lower(trim(word, ' ')) AS form, count(*) AS records, sum(cnt)::BIGINT AS total FROM records GROUP BY word)
SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY form) AS variants FROM totals) WHERE variants > 1
"""

RESENT_RECORDS_SQL = RECORDS_CTE + r""",
numbered AS (SELECT word, cnt, row_number() OVER (PARTITION BY word, ts_ms, cnt ORDER BY seq) AS n FROM records)
SELECT word, count(*) AS records, count(*) FILTER (n > 1) AS repeats, sum(cnt)::BIGINT AS total,
       sum(cnt) FILTER (n = 1)::BIGINT AS total_once
FROM numbered GROUP BY word HAVING count(*) FILTER (n > 1) > 0
"""

TRENDING_WORDS_SQL = RECORDS_CTE + r""",
totals AS (
  SELECT ts_ms - (((ts_ms % 60000) + 60000) % 60000) AS interval_start_ms, lower(trim(word, ' ')) AS key,
         sum(cnt)::BIGINT AS total, count(*) AS records
  FROM records GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY interval_start_ms ORDER BY total DESC, key) AS rank
FROM totals QUALIFY rank <= 10
"""

WINDOW_LATENESS_BY_SEQ_RANGE_SQL = CLASSIFIED_CTE + r""",
ranges AS (
  SELECT seq - (((seq % 100000) + 100000) % 100000) AS range_start, max(ts_ms) AS highest,
         count(*) FILTER (status = 'on_time') AS on_time_records, count(*) FILTER (status = 'late') AS late_records,
         count(*) FILTER (status = 'dropped') AS dropped_records
  FROM classified GROUP BY ALL)
SELECT *, max(highest) OVER (ORDER BY range_start) AS end_watermark_ms FROM ranges
"""

LATENESS_TRADEOFF_SQL = CLASSIFIED_CTE + r""",
judged AS (
  SELECT m AS lateness_ms, word, window_start_ms, cnt,
         CASE WHEN watermark_ms IS NULL OR watermark_ms < window_start_ms + 2999 THEN 'on_time'
              WHEN watermark_ms < window_start_ms + 2999 + m THEN 'late' ELSE 'dropped' END AS s
  FROM classified, (VALUES (0), (1000), (5000), (60000), (900000)) settings(m))
SELECT lateness_ms, count(*) FILTER (s = 'on_time') AS on_time_records, count(*) FILTER (s = 'late') AS late_records,
       count(*) FILTER (s = 'dropped') AS dropped_records, coalesce(sum(cnt) FILTER (s = 'dropped'), 0)::BIGINT AS dropped_total,
       count(DISTINCT (word, window_start_ms)) FILTER (s = 'on_time') + count(*) FILTER (s = 'late') AS emissions
FROM judged GROUP BY lateness_ms
"""

SAVEPOINT_JOB_SQL = RECORDS_CTE + r""",
fed AS (SELECT word, count(*) AS records, sum(cnt)::BIGINT AS feed_total FROM records GROUP BY word)
SELECT word, coalesce(s.total, 0) AS restored_total, coalesce(f.feed_total, 0) AS feed_total,
       coalesce(s.total, 0) + coalesce(f.feed_total, 0) AS total, coalesce(f.records, 0) AS records
FROM saved_totals s FULL JOIN fed f USING (word)
"""

CONSUMER_RESET_AUDIT_SQL = r"""
WITH ranges AS (
  SELECT group_id, topic, partition, next_offset,
         lag(next_offset) OVER (PARTITION BY group_id, topic, partition ORDER BY committed_at, commit_id) AS before
  FROM offset_commits),
times AS (
  SELECT r.group_id, r.topic, r.partition, t."offset", count(*) AS n
  FROM ranges r JOIN (SELECT DISTINCT topic, partition, "offset" FROM topic_records) t
    ON t.topic = r.topic AND t.partition = r.partition AND t."offset" < r.next_offset AND t."offset" >= coalesce(r.before, 0)
  GROUP BY ALL HAVING count(*) > 1),
again AS (SELECT group_id, topic, partition, count(*) AS repeated_records, sum(n - 1)::BIGINT AS extra_reads FROM times GROUP BY ALL)
SELECT r.group_id, r.topic, r.partition, count(*) AS commits, count(*) FILTER (next_offset < before) AS resets,
       coalesce(any_value(repeated_records), 0) AS repeated_records, coalesce(any_value(extra_reads), 0) AS extra_reads
FROM ranges r LEFT JOIN again USING (group_id, topic, partition) GROUP BY ALL
"""
