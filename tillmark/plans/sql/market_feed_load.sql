-- The status and typed fields of every supplier line.
WITH matched AS (
    SELECT line_id, regexp_full_match(raw_line, pattern) AS well_formed,
           [regexp_extract(raw_line, '^' || pattern || '$', 1),
            regexp_extract(raw_line, '^' || pattern || '$', 2),
            regexp_extract(raw_line, '^' || pattern || '$', 3)] AS raw_fields
    FROM market_feed,
         (SELECT concat_ws(',', field, field, field) AS pattern
          FROM (VALUES ('("(?:[^"]|"")*"|[^",]*)')) AS syntax(field))
    WHERE line_no <> 1
), unquoted AS (
    SELECT line_id, well_formed,
           [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN raw_fields] AS fields
    FROM matched
), checked AS (
    SELECT *, CASE WHEN NOT well_formed THEN 'malformed'
                   WHEN fields[1] IS NULL THEN 'no_brand'
                   WHEN NOT regexp_full_match(fields[3], '-?[0-9]+(\.[0-9]+)?') THEN 'bad_amount'
                   ELSE 'ok' END AS status
    FROM unquoted
)
SELECT line_id, status,
       CASE WHEN status = 'ok' THEN fields[1] END AS brand,
       CASE WHEN status = 'ok' THEN fields[2] END AS channel,
       CASE WHEN status = 'ok' THEN TRY_CAST(fields[3] AS DOUBLE) END AS total_us_sales
FROM checked
