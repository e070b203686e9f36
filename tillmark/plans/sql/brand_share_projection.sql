-- Shares of favorites after eight steps of the observed switching.
-- uses: favorite_switching
WITH RECURSIVE moves AS (
    SELECT *, households / sum(households) OVER (PARTITION BY category, from_brand) AS chance,
           households / sum(households) OVER (PARTITION BY category) AS share
    FROM (SELECT category, from_brand, to_brand, sum(households) AS households
          FROM favorite_switching GROUP BY ALL)
), shares AS (
    SELECT 0 AS step, category, to_brand AS brand, sum(share) AS share FROM moves GROUP BY ALL
    UNION ALL
    SELECT s.step + 1, s.category, coalesce(m.to_brand, s.brand), sum(s.share * coalesce(chance, 1))
    FROM shares s LEFT JOIN moves m ON m.category = s.category AND m.from_brand = s.brand
    WHERE s.step < 8
    GROUP BY ALL
)
SELECT category, brand, coalesce(sum(share) FILTER (step = 0), 0) AS start_share,
       coalesce(sum(share) FILTER (step = 8), 0) AS projected_share
FROM (SELECT category, from_brand AS brand FROM moves UNION SELECT category, to_brand FROM moves)
LEFT JOIN shares USING (category, brand)
GROUP BY ALL
