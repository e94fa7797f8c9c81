SELECT t.tier, c.vendor_count
FROM (VALUES ('Excellent', 0), ('Good', 1), ('Average', 2), ('Poor', 3)) AS t(tier, pos)
LEFT JOIN (SELECT tier, count(*) AS vendor_count FROM scorecard_rows GROUP BY tier) AS c ON t.tier = c.tier
ORDER BY t.pos
