-- Quarterly repeat buyers, counted from the baskets.
-- uses: repeat_buyers
SELECT category, brand, fis_quarter_id, brand_hhs, brand_repeats, brand_repeaters,
       brand_repeats / brand_hhs AS brand_repeatrate_adj
FROM repeat_buyers
