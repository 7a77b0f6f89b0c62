-- Per extract: rows landed, repeated rows, distinct and missing page numbers,
-- pages that are not a JSON object with a data array, and the page cutoff
-- (pages kept, completeness) as the paged scan applies it.
WITH per_page AS (
    SELECT run_id, page_no, min(slug) AS slug, count(*) AS n_rows,
           max(CASE WHEN coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
                         AND json_type(body, '$.data') = 'ARRAY' THEN 1 ELSE 0 END) AS shaped
    FROM feed_pages GROUP BY run_id, page_no
), counts AS (
    SELECT run_id, min(slug) AS slug, sum(n_rows) AS page_rows, count(*) AS distinct_pages,
           count(*) FILTER (WHERE page_no >= 1) AS numbered,
           greatest(max(page_no), 0) AS last_page,
           count(*) FILTER (WHERE shaped = 0) AS invalid_pages
    FROM per_page GROUP BY run_id
), pages AS (
    SELECT DISTINCT run_id, slug, page_no, fetched_at, body FROM feed_pages
    WHERE run_id IS NOT NULL AND page_no IS NOT NULL
), parsed AS (
    SELECT *,
           coalesce(json_valid(body), false) AS readable,
           CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) END AS body_type,
           CASE WHEN coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
                THEN json_type(body, '$.data') END AS data_type
    FROM pages
), sized AS (
    SELECT *,
           CASE WHEN data_type = 'ARRAY' THEN json_array_length(body, '$.data') ELSE 0 END AS n,
           CASE WHEN body_type = 'OBJECT' AND json_type(body, '$.total') IN ('UBIGINT', 'BIGINT')
                THEN CAST(json_extract(body, '$.total') AS BIGINT) END AS page_total
    FROM parsed
), walked AS (
    SELECT *,
           max(CASE WHEN page_no = 1 THEN page_total END) OVER (PARTITION BY run_id) AS total,
           row_number() OVER w AS rn,
           sum(n) OVER w AS read_so_far
    FROM sized
    WINDOW w AS (PARTITION BY run_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), flagged AS (
    SELECT *,
           bool_or(NOT (data_type = 'ARRAY' AND n > 0) OR page_no <> rn) OVER w AS broken,
           (n < 500 OR read_so_far >= coalesce(total, 0)) AS stop_here
    FROM walked
    WINDOW w AS (PARTITION BY run_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), kept AS (
    SELECT *,
           coalesce(bool_or(stop_here) OVER (PARTITION BY run_id ORDER BY page_no
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS stopped
    FROM flagged
),
cut AS (
    SELECT run_id, min(slug) AS slug, min(fetched_at) AS fetched_at,
       CAST(count(*) FILTER (WHERE NOT broken AND NOT stopped) AS INTEGER) AS pages_kept,
       CAST(coalesce(sum(n) FILTER (WHERE NOT broken AND NOT stopped), 0) AS BIGINT) AS records_kept,
       max(total) AS total,
       coalesce(sum(n) FILTER (WHERE NOT broken AND NOT stopped), 0) >= max(total) AS complete
FROM kept GROUP BY run_id
)
SELECT c.run_id, c.slug, CAST(c.page_rows AS BIGINT) AS page_rows,
       CAST(c.page_rows - c.distinct_pages AS BIGINT) AS repeated_rows,
       CAST(c.distinct_pages AS BIGINT) AS distinct_pages,
       CAST(c.last_page - c.numbered AS BIGINT) AS missing_pages,
       CAST(c.invalid_pages AS BIGINT) AS invalid_pages, k.pages_kept, k.complete
FROM counts c LEFT JOIN cut k USING (run_id)
