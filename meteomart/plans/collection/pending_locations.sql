SELECT * FROM {{resume_dates}} WHERE start_date < (SELECT max(run_date) FROM archive_responses)
