-- Once all lines have arrived, the live baskets are the batch ones.
-- uses: basket_rollup
SELECT * FROM basket_rollup
