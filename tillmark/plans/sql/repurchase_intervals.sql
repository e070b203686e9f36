-- Days between consecutive visits.
-- uses: timed_visits
SELECT category, brand, count(*) AS gap_count, count(DISTINCT hshd_id) AS repeat_hhs,
       avg(gap) AS mean_days, quantile_cont(gap, 0.5) AS median_days,
       quantile_cont(gap, 0.9) AS p90_days
FROM (SELECT *, (epoch_us(visit_ts) - lag(epoch_us(visit_ts))
                    OVER (PARTITION BY hshd_id, category, brand ORDER BY visit_no)) / 864e8 AS gap
      FROM timed_visits)
WHERE gap IS NOT NULL
GROUP BY ALL
