SELECT * FROM {{timed_history}}
UNION ALL BY NAME
SELECT * FROM {{committed_rows}}
