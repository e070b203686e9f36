-- Households by their favorite brand in two consecutive quarters.
-- uses: household_brand_rank, quarters
WITH favorites AS (
    SELECT category, fis_quarter_id, quarter_no, hshd_id, min(brand) AS brand
    FROM household_brand_rank JOIN quarters USING (fis_quarter_id)
    WHERE product_rank = 1
    GROUP BY ALL
)
SELECT *, households / sum(households) OVER (PARTITION BY category, fis_quarter_id, from_brand)
              AS switch_share
FROM (SELECT b.category, b.fis_quarter_id, a.brand AS from_brand, b.brand AS to_brand,
             count(*) AS households
      FROM favorites a
      JOIN favorites b
        ON a.category = b.category AND a.hshd_id = b.hshd_id AND a.quarter_no + 1 = b.quarter_no
      GROUP BY ALL)
