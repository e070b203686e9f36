-- Household ids grouped by chains of card conversions.
WITH RECURSIVE links AS (
    SELECT hshd_id AS one, converted_hshd_id AS other FROM purchase_lines
    UNION
    SELECT converted_hshd_id, hshd_id FROM purchase_lines
), reached AS (
    SELECT one AS hshd_id, one FROM links WHERE one IS NOT NULL
    UNION
    SELECT hshd_id, other FROM reached JOIN links USING (one) WHERE other IS NOT NULL
)
SELECT hshd_id, min(one) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
