-- Extracts that landed after a newer extract of the same slug.
WITH runs AS (
    SELECT run_id, min(slug) AS slug, min(fetched_at) AS fetched_at, min(landed_at) AS landed_at
    FROM feed_pages GROUP BY run_id
), newer AS (
    SELECT a.run_id, count(*) AS newer_before
    FROM runs a JOIN runs b
      ON a.slug = b.slug AND b.fetched_at > a.fetched_at AND b.landed_at < a.landed_at
    GROUP BY a.run_id
)
SELECT r.run_id, r.slug, r.fetched_at, r.landed_at,
       CAST(floor((epoch_us(r.landed_at) - epoch_us(r.fetched_at)) / 1000000.0) AS BIGINT) AS lag_seconds,
       n.newer_before
FROM runs r JOIN newer n USING (run_id)
