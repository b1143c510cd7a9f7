-- Table versions that no reader is on any more, and what removing them frees.
WITH files AS (SELECT DISTINCT table_name, version, path, bytes FROM table_files),
latest AS (
  SELECT table_name, version FROM table_readers
  QUALIFY row_number() OVER (PARTITION BY reader, table_name ORDER BY moved_at DESC, version DESC NULLS LAST) = 1
),
stale AS (
  SELECT DISTINCT table_name, version FROM files f
  WHERE version <= (SELECT max(version) FROM table_readers r WHERE r.table_name = f.table_name)
    AND NOT EXISTS (SELECT 1 FROM latest l WHERE l.table_name = f.table_name AND l.version = f.version)
)
SELECT s.table_name, s.version, count(*) AS n_files, sum(f.bytes)::BIGINT AS bytes,
       coalesce(sum(f.bytes) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM files o LEFT JOIN stale t ON t.table_name = o.table_name AND t.version = o.version
         WHERE o.table_name = f.table_name AND o.path = f.path AND (t.version IS NULL OR o.version > f.version))), 0)::BIGINT AS freed_bytes
FROM stale s JOIN files f ON f.table_name = s.table_name AND f.version = s.version
GROUP BY s.table_name, s.version
