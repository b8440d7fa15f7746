-- Each station position's nearest town positions, ties included, each under its first name.
-- uses: station_town_distances
SELECT station_id, latitude, longitude, city_clean, city, lat, lng, distance_km
FROM station_town_distances
QUALIFY rank() OVER (PARTITION BY station_id, latitude, longitude ORDER BY distance_km) = 1
    AND row_number() OVER (PARTITION BY station_id, latitude, longitude, lat, lng ORDER BY city) = 1
