-- Each input's population stability index.
WITH cohorts AS (
    SELECT true AS is_history, * FROM brand_history UNION ALL SELECT false, * FROM brand_features
), observed AS (
    SELECT is_history, feature, if(isfinite(raw), raw, NULL) AS x
    FROM cohorts UNPIVOT INCLUDE NULLS (raw FOR feature IN (
        numstores, preperiod_sps, preperiod_sales, item_count, age_quarters, price_index,
        promo_share, online_share, prior_growth))
), deciles AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature, list(x ORDER BY x) AS sorted
          FROM observed WHERE is_history AND x IS NOT NULL GROUP BY ALL)
), bins AS (
    SELECT feature, if(x IS NULL, -1, coalesce(len([e FOR e IN edges IF e < x]), 0)) AS bin,
           count(*) FILTER (is_history) AS earlier, count(*) FILTER (NOT is_history) AS later
    FROM observed LEFT JOIN deciles USING (feature)
    GROUP BY ALL
)
SELECT feature, sum((q - p) * ln(q / p)) AS psi,
       coalesce(sum(earlier) FILTER (bin = -1), 0)::BIGINT AS history_missing,
       coalesce(sum(later) FILTER (bin = -1), 0)::BIGINT AS current_missing
FROM (SELECT *, greatest(earlier / nullif((SELECT count(*) FROM brand_history), 0), 1e-4) AS p,
             greatest(later / nullif((SELECT count(*) FROM brand_features), 0), 1e-4) AS q
      FROM bins)
GROUP BY ALL
