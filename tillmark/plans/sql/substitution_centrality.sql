-- PageRank over substitution shares. After 180 steps the error is below 0.85^180, or 2e-13.
-- uses: substitutes
WITH RECURSIVE ranks AS (
    SELECT 0 AS step, category, fis_quarter_id, brand_x,
           count(*) OVER (PARTITION BY category, fis_quarter_id) AS n, 1 / n AS centrality
    FROM (SELECT DISTINCT category, fis_quarter_id, brand_x FROM substitutes)
    UNION ALL
    SELECT step + 1, category, fis_quarter_id, brand_y, n,
           0.15::DOUBLE / n + 0.85 * sum(centrality * chi_sq_pct)
    FROM ranks JOIN substitutes USING (category, fis_quarter_id, brand_x)
    WHERE step < 180
    GROUP BY step, category, fis_quarter_id, brand_y, n
)
SELECT category, fis_quarter_id, brand_x AS brand, centrality FROM ranks WHERE step = 180
