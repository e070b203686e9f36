-- The loyalty metrics, each indexed to its slice's mean.
-- uses: brand_exclusivity, favorite_share, share_of_requirements
SELECT category, brand, fis_quarter_id, sor_revenue, sor_units, upc_fav_spend, upc_tot_spend,
       fav_share_ratio, exclusive_share,
       avg(sor_revenue) OVER slice AS avg_sor_revenue,
       avg(sor_units) OVER slice AS avg_sor_units,
       avg(fav_share_ratio) OVER slice AS avg_fav_share_ratio,
       avg(exclusive_share) OVER slice AS avg_exclusive_share,
       sor_revenue / nullif(avg_sor_revenue, 0) AS ind_sor_revenue,
       sor_units / nullif(avg_sor_units, 0) AS ind_sor_units,
       fav_share_ratio / nullif(avg_fav_share_ratio, 0) AS ind_fav_share_ratio,
       exclusive_share / nullif(avg_exclusive_share, 0) AS ind_exclusive_share
FROM share_of_requirements
JOIN favorite_share USING (category, brand, fis_quarter_id)
JOIN brand_exclusivity USING (category, brand, fis_quarter_id)
WINDOW slice AS (PARTITION BY category, fis_quarter_id)
