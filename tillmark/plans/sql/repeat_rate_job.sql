-- The share of buyers with two or more visits in the quarter.
-- uses: repeat_buyers
SELECT * EXCLUDE (visits), brand_repeats / brand_hhs AS brand_repeatrate_adj FROM repeat_buyers
