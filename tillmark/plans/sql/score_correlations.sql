-- Correlations of the predicted with the actual measures.
-- uses: growth_backtest_job
SELECT predicted_measure, actual_measure,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM (SELECT predicted_measure, actual_measure,
             [predicted_score, pred_rank, pred_category_rank][i] AS x,
             [actual_score, actual_rank, actual_category_rank][j] AS y
      FROM (VALUES (1, 'predicted_score'), (2, 'pred_rank'), (3, 'pred_category_rank'))
               AS predicted(i, predicted_measure)
      JOIN (VALUES (1, 'actual_score'), (2, 'actual_rank'), (3, 'actual_category_rank'))
               AS actual(j, actual_measure) ON true
      LEFT JOIN growth_backtest_job ON true)
GROUP BY ALL
