-- The closest gazetteer name for each unknown city.
-- uses: stray_cities, stray_city_distances
SELECT s.city_clean, transactions, name AS suggestion, edits AS edit_distance
FROM stray_cities AS s
LEFT JOIN stray_city_distances AS d ON d.city_clean = s.city_clean AND edits <= 2
QUALIFY row_number() OVER (PARTITION BY s.city_clean ORDER BY edits, name) = 1
