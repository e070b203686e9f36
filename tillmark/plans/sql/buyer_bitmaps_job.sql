-- Buyers, spend and units per brand and quarter.
-- uses: brand_totals_export
SELECT category, brand, fis_quarter_id, brand_hhs AS households, brand_spend AS spend,
       brand_units AS units
FROM brand_totals_export
