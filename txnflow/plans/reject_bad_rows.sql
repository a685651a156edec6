SELECT row_id, field_name,
       CASE WHEN raw_value IS NULL THEN 'missing'
            WHEN regexp_full_match(raw_value, '[[:space:]]*') THEN 'empty'
            ELSE 'invalid' END AS reason,
       raw_value
FROM {{export_numbers}}
WHERE number IS NULL
UNION ALL
SELECT row_id, 'profile', coalesce(outcome, 'no_response'), NULL
FROM export_rows LEFT JOIN {{parse_profile_responses}} USING (row_id)
WHERE outcome IS DISTINCT FROM 'ok'
