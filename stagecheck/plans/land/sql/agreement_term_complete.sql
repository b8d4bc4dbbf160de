-- Term, unit and expiry required; missing extension details flagged for review.
SELECT agreement_id AS record_id,
       CASE WHEN term IS NULL OR term_unit IS NULL OR expire_date_calc IS NULL THEN 'FAIL'
            WHEN extended_term IS NULL OR extended_term_unit IS NULL OR extended_exp_date_calc IS NULL THEN 'CHECK'
            ELSE 'PASS' END AS status,
       CASE WHEN term IS NULL OR term_unit IS NULL OR expire_date_calc IS NULL THEN 'missing: ' || missing
            WHEN extended_term IS NULL OR extended_term_unit IS NULL OR extended_exp_date_calc IS NULL
                 THEN 'refer to the source data; missing: ' || missing
            ELSE 'PASS' END AS message
FROM (
    SELECT *,
           concat_ws('; ',
               CASE WHEN term IS NULL THEN 'term' END,
               CASE WHEN term_unit IS NULL THEN 'term_unit' END,
               CASE WHEN expire_date_calc IS NULL THEN 'expire_date_calc' END,
               CASE WHEN extended_term IS NULL THEN 'extended_term' END,
               CASE WHEN extended_term_unit IS NULL THEN 'extended_term_unit' END,
               CASE WHEN extended_exp_date_calc IS NULL THEN 'extended_exp_date_calc' END) AS missing
    FROM agreement
)
