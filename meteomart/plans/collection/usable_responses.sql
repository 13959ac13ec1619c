SELECT *
FROM archive_responses
WHERE response_id IN (SELECT response_id FROM {{fetch_outcomes}} WHERE outcome = 'ok')
