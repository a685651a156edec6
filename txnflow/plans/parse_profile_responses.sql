WITH documents AS (
    SELECT row_id, body, CASE WHEN json_valid(body) THEN body END AS doc FROM profile_responses
), leaves AS (
    SELECT *, json_extract_string(doc, ['$.results[0].name.first', '$.results[0].name.last',
                                        '$.results[0].gender', '$.results[0].picture.large']) AS leaf,
           CASE WHEN body IS NULL THEN 'no_body'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
                WHEN coalesce(json_array_length(doc, '$.results'), 0) = 0 THEN 'no_result'
                WHEN list_count(leaf) < 4 THEN 'incomplete'
                ELSE 'ok' END AS outcome
    FROM documents
)
SELECT row_id, outcome,
       if(outcome = 'ok', leaf[1], NULL) AS firstname, if(outcome = 'ok', leaf[2], NULL) AS lastname,
       if(outcome = 'ok', leaf[3], NULL) AS gender, if(outcome = 'ok', leaf[4], NULL) AS picture
FROM leaves
