-- Mean loyalty per actual growth quintile.
-- uses: growth_ranking, loyalty_whole_history
SELECT actual_quintile, count(*) AS brand_count, count(total_hhs) AS matched_count,
       avg(exclusive_share) AS avg_exclusive_share, avg(fav_share_ratio) AS avg_fav_share_ratio,
       avg(sor_revenue) AS avg_sor_revenue, avg(sor_units) AS avg_sor_units
FROM growth_ranking LEFT JOIN loyalty_whole_history USING (category, brand)
GROUP BY ALL
