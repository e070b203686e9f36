-- All purchase metrics side by side.
-- uses: repeat_rate_job, loyalty_scorecard_job, exposed_households_job, substitutes
SELECT category, brand, fis_quarter_id, brand_hhs, brand_repeatrate_adj, sor_revenue,
       fav_share_ratio, exclusive_share, tot_hhs, brand_hhs / tot_hhs AS penetration,
       coalesce(pairs, 0) AS substitutes
FROM repeat_rate_job
LEFT JOIN loyalty_scorecard_job USING (category, brand, fis_quarter_id)
LEFT JOIN exposed_households_job USING (category, brand, fis_quarter_id)
LEFT JOIN (SELECT category, brand_x AS brand, fis_quarter_id, count(*) AS pairs
           FROM substitutes GROUP BY ALL) USING (category, brand, fis_quarter_id)
