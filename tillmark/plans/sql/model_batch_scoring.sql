-- Every row's prediction under each saved additive model.
-- uses: filled_features
WITH terms AS (
    SELECT * FROM model_terms
    WHERE isfinite(base) AND isfinite(slope)
      AND isfinite(coalesce(lower_bound, 0)) AND isfinite(coalesce(upper_bound, 0))
), inputs AS (
    UNPIVOT filled_features
    ON numstores, preperiod_sps, preperiod_sales, item_count, age_quarters, price_index,
       promo_share, online_share, prior_growth
    INTO NAME feature VALUE x
), parts AS (
    SELECT row_id, model_name, base + slope * x AS part
    FROM inputs JOIN terms USING (feature)
    WHERE (lower_bound IS NULL OR lower_bound <= x) AND (upper_bound IS NULL OR x < upper_bound)
    UNION ALL
    SELECT row_id, model_name, base FROM brand_features, terms WHERE feature IS NULL
    UNION ALL
    SELECT row_id, model_name, 0 FROM brand_features, (SELECT DISTINCT model_name FROM model_terms)
)
SELECT row_id, model_name, sum(part) AS prediction FROM parts GROUP BY ALL
