-- Export rows with valid numbers and a complete profile.
SELECT typed.*, firstname, lastname, gender, picture
FROM {{type_export_rows}} AS typed
JOIN {{parse_profile_responses}} USING (row_id)
WHERE outcome = 'ok'
