-- uses: risk_flags
SELECT count(*) FILTER (severity = 'High') AS high_count, count(*) FILTER (severity = 'Medium') AS medium_count,
    count(*) AS total_count
FROM risk_flags
