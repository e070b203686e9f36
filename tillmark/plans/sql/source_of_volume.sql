-- Each brand's change in spend by its source.
-- uses: household_movements
SELECT category, brand, fis_quarter_id, sum(prior_spend) AS prior_spend, sum(spend) AS spend,
       sum(switched_in) AS switched_in, sum(switched_out) AS switched_out,
       sum(if(is_new, rise - switched_in, 0)) AS new_buyer_spend,
       sum(if(is_lost, fall - switched_out, 0)) AS lost_buyer_spend,
       sum(if(is_new, 0, rise - switched_in)) AS expansion,
       sum(if(is_lost, 0, fall - switched_out)) AS contraction
FROM household_movements
GROUP BY ALL
