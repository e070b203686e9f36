-- With no earlier export, every quarter of both published tables has to be added.
-- uses: exposed_households_job, substitution_scores_job
SELECT fis_quarter_id, table_name, 0::BIGINT AS exported_rows, count(*) AS published_rows,
       'added' AS change
FROM (SELECT fis_quarter_id, 'penetration_export' AS table_name FROM exposed_households_job
      UNION ALL
      SELECT fis_quarter_id, 'substitution_export' FROM substitution_scores_job)
GROUP BY fis_quarter_id, table_name
