-- Households that had both brands in one basket.
-- uses: brand_pairs
SELECT * EXCLUDE (hshd_xy) FROM brand_pairs WHERE hshd_same > 0
