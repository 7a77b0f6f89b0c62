SELECT table_name, partition, count(*) AS files,
       count(*) FILTER (superseded_at IS NULL AND size_bytes < 33554432) AS small_files,
       count(superseded_at) AS superseded_files,
       coalesce(sum(size_bytes) FILTER (superseded_at IS NULL), 0)::BIGINT AS current_bytes,
       coalesce(sum(size_bytes) FILTER (superseded_at IS NOT NULL), 0)::BIGINT AS superseded_bytes
FROM stored_files
GROUP BY table_name, partition
HAVING 2 * count(*) FILTER (superseded_at IS NOT NULL OR size_bytes < 33554432) > count(*)
   AND NOT (count(*) = 1 AND count(superseded_at) = 0)
