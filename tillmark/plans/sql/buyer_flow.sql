-- New, retained, returning, lapsed and switched buyers.
-- uses: quarterly_buyers, quarters
WITH states AS (
    SELECT category, brand, hshd_id, fis_quarter_id, q.quarter_no,
           bool_or(b.quarter_no = q.quarter_no) AS buys,
           bool_or(b.quarter_no = q.quarter_no - 1) AS bought_last,
           bool_or(b.quarter_no < q.quarter_no) AS bought_ever
    FROM quarterly_buyers b, quarters q
    GROUP BY ALL
)
SELECT category, brand, fis_quarter_id,
       count(*) FILTER (buys AND NOT bought_ever) AS new_hhs,
       count(*) FILTER (buys AND bought_last) AS retained_hhs,
       count(*) FILTER (buys AND bought_ever AND NOT bought_last) AS returning_hhs,
       count(*) FILTER (NOT buys) AS lapsed_hhs,
       count(*) FILTER (NOT buys AND shops) AS switched_hhs
FROM states
LEFT JOIN (SELECT DISTINCT category, hshd_id, quarter_no, true AS shops FROM quarterly_buyers)
    USING (category, hshd_id, quarter_no)
WHERE buys OR bought_last
GROUP BY ALL
