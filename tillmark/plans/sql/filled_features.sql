-- Brand features with missing and non-finite numbers as 0.
SELECT row_id, category, brand, department, is_private_label,
       if(isfinite(COLUMNS(* EXCLUDE (row_id, category, brand, department, is_private_label))),
          COLUMNS(* EXCLUDE (row_id, category, brand, department, is_private_label)), 0)
FROM brand_features
