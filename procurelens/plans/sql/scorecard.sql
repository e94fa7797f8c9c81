SELECT * FROM scorecard_rows ORDER BY rank
