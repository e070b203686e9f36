-- The first refresh, which builds every quarter.
-- uses: brand_metrics_run
SELECT *, 1 AS refreshed FROM brand_metrics_run
