SELECT
    CAST(count(*) FILTER (WHERE severity = 'High') AS BIGINT) AS high,
    CAST(count(*) FILTER (WHERE severity = 'Medium') AS BIGINT) AS medium,
    count(*) AS total
FROM flag_rows
