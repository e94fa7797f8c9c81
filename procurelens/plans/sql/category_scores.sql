SELECT category, CAST(sum(CAST(composite_score AS DECIMAL(38,1))) AS DOUBLE) / count(composite_score) AS avg_score
FROM scorecard_rows WHERE category IS NOT NULL
GROUP BY category
ORDER BY avg_score DESC, category
