-- Brand spend by what else its buyers buy.
-- uses: household_brand_summary, household_totals, substitutes
WITH covered AS (
    SELECT DISTINCT category, fis_quarter_id, hshd_id, brand_x AS brand, true AS is_covered
    FROM household_brand_summary JOIN substitutes USING (category, fis_quarter_id)
    WHERE household_brand_summary.brand = brand_y
)
SELECT *, row_number() OVER (PARTITION BY category, fis_quarter_id
                             ORDER BY at_risk_spend + uncertain_spend, brand)::INT AS delist_rank
FROM (SELECT category, brand, fis_quarter_id, sum(hh_upc_spend) AS brand_spend,
             coalesce(sum(hh_upc_spend) FILTER (brands = 1), 0) AS at_risk_spend,
             coalesce(sum(hh_upc_spend) FILTER (is_covered), 0) AS covered_spend,
             coalesce(sum(hh_upc_spend) FILTER (brands > 1 AND is_covered IS NULL), 0)
                 AS uncertain_spend
      FROM household_brand_summary
      JOIN household_totals USING (category, fis_quarter_id, hshd_id)
      LEFT JOIN covered USING (category, fis_quarter_id, hshd_id, brand)
      GROUP BY ALL)
