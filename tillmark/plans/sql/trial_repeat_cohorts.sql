-- First-time buyers followed through the later quarters.
-- uses: quarterly_buyers, quarters
WITH buyers AS (
    SELECT *, min(quarter_no) OVER (PARTITION BY category, brand, hshd_id) AS trial_no
    FROM quarterly_buyers
)
SELECT *, active_hhs / cohort_hhs AS retention
FROM (SELECT category, brand, trial.fis_quarter_id AS trial_quarter,
             (later.quarter_no - trial_no)::INT AS quarters_since,
             count(DISTINCT hshd_id) AS cohort_hhs,
             count(*) FILTER (buyers.quarter_no = later.quarter_no) AS active_hhs
      FROM buyers
      JOIN quarters trial ON trial.quarter_no = trial_no
      JOIN quarters later ON later.quarter_no >= trial_no
      GROUP BY ALL)
