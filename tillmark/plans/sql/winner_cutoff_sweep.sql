-- Precision, recall and lift at every whole percent picked.
-- uses: growth_backtest_job
SELECT top_percent::INT AS top_percent, picked, sum(actual_winner)::BIGINT AS tp,
       arg_max(predicted_score, pred_rank) AS min_predicted_score, tp / picked AS precision_rate,
       tp / nullif(winners, 0) AS recall_rate, precision_rate / nullif(winners / n, 0) AS lift
FROM (SELECT *, (top_percent * n + 99) // 100 AS picked
      FROM range(1, 101) AS percents(top_percent),
           (SELECT count(*) AS n, sum(actual_winner) AS winners FROM growth_backtest_job))
JOIN growth_backtest_job ON pred_rank <= picked
GROUP BY top_percent, picked, winners, n
