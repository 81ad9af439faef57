"""DuckDB statements of the offset queries' results over the stored topic tables.

Queries that decode record bytes have no statement here: DuckDB cannot replace
invalid UTF-8 the way the readers do, so the tests check those against a
record-by-record decode instead.
"""

_LATEST = """
WITH latest AS (
  SELECT group_id, topic, "partition", arg_max(commit_id, (committed_at, commit_id)) AS commit_id,
         arg_max(next_offset, (committed_at, commit_id)) AS next_offset,
         arg_max(committed_at, (committed_at, commit_id)) AS committed_at
  FROM offset_commits GROUP BY group_id, topic, "partition")
"""

LATEST_COMMITS_SQL = _LATEST + "SELECT * FROM latest"

TOPIC_LAG_SQL = _LATEST + """
SELECT l.group_id, l.topic, l."partition", l.next_offset AS committed_offset, e.log_end AS log_end_offset,
       e.log_end - l.next_offset AS lag
FROM latest l LEFT JOIN (SELECT topic, "partition", max("offset") + 1 AS log_end FROM topic_records GROUP BY ALL) e
  ON l.topic = e.topic AND l."partition" = e."partition"
"""

START_POSITIONS_SQL = _LATEST + """
SELECT b."partition",
       coalesce(x.start_offset, l.next_offset, b.log_end) AS start_offset,
       CASE WHEN x.start_offset IS NOT NULL THEN 'explicit' WHEN l.next_offset IS NOT NULL THEN 'committed'
            ELSE 'reset' END AS source
FROM (SELECT "partition", max("offset") + 1 AS log_end FROM topic_records WHERE topic = 'test1' GROUP BY ALL) b
LEFT JOIN (SELECT * FROM latest WHERE group_id = 'group_1' AND topic = 'test1') l ON b."partition" = l."partition"
LEFT JOIN (SELECT "partition", max(start_offset) AS start_offset FROM explicit_offsets WHERE topic = 'test1' GROUP BY ALL) x
  ON b."partition" = x."partition"
"""

COMMIT_OFFSETS_SQL = _LATEST + """,
read AS (
  SELECT r."partition", max(r."offset") + 1 AS next_offset
  FROM topic_records r
  JOIN (SELECT b."partition", coalesce(l.next_offset, b.log_end) AS start_offset
        FROM (SELECT "partition", max("offset") + 1 AS log_end FROM topic_records WHERE topic = 'test1' GROUP BY ALL) b
        LEFT JOIN (SELECT * FROM latest WHERE group_id = 'group_1' AND topic = 'test1') l
          ON b."partition" = l."partition") s
    ON r."partition" = s."partition"
  WHERE r.topic = 'test1' AND r."offset" >= s.start_offset
  GROUP BY r."partition")
SELECT coalesce(l.group_id, 'group_1') AS group_id, coalesce(l.topic, 'test1') AS topic,
       coalesce(l."partition", r."partition") AS "partition", coalesce(r.next_offset, l.next_offset) AS next_offset
FROM latest l FULL JOIN read r ON l.group_id = 'group_1' AND l.topic = 'test1' AND l."partition" = r."partition"
"""

TOPIC_SNAPSHOT_SQL = """
WITH records AS (SELECT DISTINCT topic, "partition", key, "offset", value FROM topic_records WHERE key IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS place,
         count(*) OVER (PARTITION BY topic, "partition", key) - 1 AS superseded
  FROM records)
SELECT topic, "partition", key, "offset", value, superseded FROM ranked WHERE place = 1 AND value IS NOT NULL
"""
