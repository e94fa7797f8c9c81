SELECT DISTINCT category FROM scorecard_rows WHERE category IS NOT NULL ORDER BY category
