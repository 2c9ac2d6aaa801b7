-- Hire requests with whole salaries and submission dates.
SELECT request_id, round(salary, 0)::DECIMAL(10,0) AS salary_whole, (submitted_at AT TIME ZONE 'UTC')::DATE AS submitted_day,
       birth_date >= '1980-01-01'::DATE AS born_1980_or_later
FROM hire_requests
