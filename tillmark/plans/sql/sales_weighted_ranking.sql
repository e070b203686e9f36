-- The ranking by 0.7 of target sales and 0.3 of growth.
-- uses: growth_ranking, standardized_growth
SELECT row_id,
       if(round(z_growth, 12) = 0, z_target, 0.7 * z_target + 0.3 * z_growth) AS weighted_score,
       row_number() OVER (ORDER BY round(weighted_score, 12) DESC, category NULLS FIRST, brand,
                                   row_id) AS weighted_rank,
       (weighted_rank <= cutoff)::INT AS weighted_winner, actual_rank - weighted_rank AS rank_shift
FROM growth_ranking JOIN standardized_growth USING (row_id)
WHERE z_target IS NOT NULL
