-- Once all lines have arrived, the live repeat rates are the batch ones.
-- uses: repeat_rate_job
SELECT * FROM repeat_rate_job
