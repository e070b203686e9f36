-- Actual quintiles within each predicted quintile.
-- uses: growth_backtest_job
SELECT *, brand_count / nullif(sum(brand_count) OVER (PARTITION BY pred_quintile), 0) AS share
FROM (SELECT pred_quintile, actual_quintile, count(row_id) AS brand_count
      FROM (SELECT (i // 5 + 1)::INT AS pred_quintile, (i % 5 + 1)::INT AS actual_quintile
            FROM range(25) AS cell(i))
      LEFT JOIN growth_backtest_job USING (pred_quintile, actual_quintile)
      GROUP BY ALL)
