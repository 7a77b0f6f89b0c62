-- Every landed slug, the companies with exactly that slug, and the id when unique.
WITH slugs AS (
    SELECT slug FROM feed_pages UNION SELECT slug FROM sheet_grid
), matched AS (
    SELECT slug, count(*) AS matches, min(id) AS id FROM companies GROUP BY slug
)
SELECT s.slug,
       CAST(coalesce(m.matches, 0) AS INTEGER) AS matches,
       CASE WHEN m.matches = 1 THEN m.id END AS company_id
FROM slugs s LEFT JOIN matched m USING (slug)
