-- Spend, units and buyers per brand and quarter.
-- uses: basket_rollup
SELECT category, brand, fis_quarter_id, sum(spend) AS brand_spend,
       sum(units)::BIGINT AS brand_units, count(DISTINCT hshd_id) AS brand_hhs
FROM basket_rollup
GROUP BY ALL
