-- Households that bought both brands.
-- uses: brand_pairs
SELECT * EXCLUDE (hshd_same) FROM brand_pairs
