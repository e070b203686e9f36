-- The backtest's rows with their confusion class and features.
-- uses: growth_backtest_job, eligible_brands
SELECT b.*, target_cagr_sales, target_sales, preperiod_sales, numstores,
       if(actual_winner = predicted_winner, 'T', 'F') || if(predicted_winner = 1, 'P', 'N') AS class
FROM growth_backtest_job b JOIN eligible_brands USING (row_id)
