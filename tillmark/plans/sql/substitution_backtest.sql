-- Where the spend of each scored brand's leavers went in the next quarter.
-- uses: household_movements, substitutes, quarters
WITH scored AS (
    SELECT category, fis_quarter_id, brand_x, quarter_no + 1 AS next_no, list(brand_y) AS others
    FROM substitutes JOIN quarters USING (fis_quarter_id)
    WHERE quarter_no < (SELECT max(quarter_no) FROM quarters)
    GROUP BY ALL
), observed AS (
    SELECT s.category, s.fis_quarter_id, brand_x,
           count(*) FILTER (brand = brand_x AND spend = 0) AS leaver_hhs,
           coalesce(sum(prior_spend) FILTER (brand = brand_x AND spend = 0), 0) AS left_spend,
           coalesce(sum(switched_out) FILTER (brand = brand_x AND spend = 0), 0) AS moved_spend,
           coalesce(sum(spend) FILTER (list_contains(others, brand)), 0)::DOUBLE
               / nullif(sum(spend) FILTER (brand != brand_x), 0) AS fair_share
    FROM scored s LEFT JOIN household_movements m ON s.category = m.category AND quarter_no = next_no
    GROUP BY ALL
), received AS (
    SELECT s.category, s.fis_quarter_id, brand_x, sum(x.switched_out * y.rise / y.rises) AS amount
    FROM scored s
    JOIN household_movements x ON (x.category, x.brand, x.quarter_no) = (s.category, brand_x, next_no)
    JOIN household_movements y ON (y.category, y.hshd_id, y.quarter_no) = (x.category, x.hshd_id, next_no)
    WHERE x.spend = 0 AND y.rise > 0 AND list_contains(others, y.brand)
    GROUP BY ALL
)
SELECT category, fis_quarter_id, brand_x, leaver_hhs, left_spend, moved_spend,
       coalesce(amount, 0) AS substitute_spend, substitute_spend / nullif(moved_spend, 0) AS capture,
       fair_share,
       (NOT EXISTS (FROM household_movements m WHERE m.category = scored.category
                    AND brand = scored.brand_x AND quarter_no >= next_no AND spend > 0))::INT AS delisted
FROM scored
JOIN observed USING (category, fis_quarter_id, brand_x)
LEFT JOIN received USING (category, fis_quarter_id, brand_x)
