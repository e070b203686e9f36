-- Items of different categories that share baskets.
-- uses: basket_rollup
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY category, brand) AS baskets
    FROM (SELECT DISTINCT hshd_id, transaction_fid, category, brand FROM basket_rollup)
)
SELECT *, baskets_ab::DOUBLE * (SELECT count(DISTINCT (hshd_id, transaction_fid)) FROM items)
              / (baskets_a::DOUBLE * baskets_b) AS lift
FROM (SELECT a.category AS category_a, a.brand AS brand_a, b.category AS category_b,
             b.brand AS brand_b, count(*) AS baskets_ab, a.baskets AS baskets_a,
             b.baskets AS baskets_b
      FROM items a JOIN items b USING (hshd_id, transaction_fid)
      WHERE a.category < b.category
      GROUP BY ALL
      HAVING count(*) >= 2)
