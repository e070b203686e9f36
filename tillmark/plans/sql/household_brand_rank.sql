-- Each household's brands ranked by engagement.
-- uses: household_brand_summary, household_totals
SELECT *, dense_rank() OVER (PARTITION BY category, fis_quarter_id, hshd_id
                             ORDER BY round(rank_summ, 12) DESC)::INT AS product_rank
FROM (SELECT category, fis_quarter_id, hshd_id, brand,
             hh_upc_spend::DOUBLE / spend::DOUBLE AS pct_hh_sub_spend,
             hh_upc_units / units AS pct_hh_sub_units,
             hh_upc_visits / visits AS pct_hh_sub_visits,
             pct_hh_sub_spend + pct_hh_sub_units + pct_hh_sub_visits AS rank_summ
      FROM household_brand_summary JOIN household_totals USING (category, fis_quarter_id, hshd_id))
