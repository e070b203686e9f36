-- The times of the first three visits.
-- uses: timed_visits
SELECT hshd_id, category, brand, max(visit_ts) FILTER (visit_no = 1) AS trial_ts,
       max(visit_ts) FILTER (visit_no = 2) AS repeat_ts,
       max(visit_ts) FILTER (visit_no = 3) AS third_ts
FROM timed_visits
GROUP BY ALL
