-- A brand's share of its own buyers' category spend and units.
-- uses: household_brand_summary, household_totals
SELECT category, brand, fis_quarter_id,
       sum(hh_upc_spend)::DOUBLE / sum(spend)::DOUBLE AS sor_revenue,
       sum(hh_upc_units) / sum(units) AS sor_units
FROM household_brand_summary JOIN household_totals USING (category, fis_quarter_id, hshd_id)
GROUP BY ALL
