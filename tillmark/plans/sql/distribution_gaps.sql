-- The five unsold brands per store and slice that most of its shoppers buy elsewhere.
-- uses: basket_rollup
WITH sold AS (FROM basket_rollup WHERE store_id IS NOT NULL), shoppers AS (
    SELECT *, count(*) OVER (PARTITION BY store_id, fis_quarter_id) AS store_hhs
    FROM (SELECT DISTINCT store_id, fis_quarter_id, hshd_id FROM sold)
), wanted AS (
    SELECT shoppers.store_id, category, fis_quarter_id, brand, store_hhs,
           count(DISTINCT hshd_id) AS elsewhere_hhs, coalesce(sum(spend), 0) AS elsewhere_spend
    FROM shoppers JOIN sold USING (hshd_id, fis_quarter_id)
    GROUP BY ALL
)
SELECT store_id, category, fis_quarter_id,
       row_number() OVER (PARTITION BY store_id, category, fis_quarter_id
                          ORDER BY elsewhere_hhs DESC, elsewhere_spend DESC, brand)::INT AS gap_rank,
       brand, store_hhs, elsewhere_hhs, elsewhere_spend, elsewhere_hhs / store_hhs AS gap_share
FROM wanted ANTI JOIN sold USING (store_id, category, fis_quarter_id, brand)
QUALIFY gap_rank <= 5
