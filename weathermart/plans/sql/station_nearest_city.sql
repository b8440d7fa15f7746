-- Each eligible station's closest town.
-- uses: station_town_distances
SELECT station_id, latitude, longitude, city AS nearest_city, city_clean, distance_km
FROM station_town_distances
QUALIFY row_number() OVER (
    PARTITION BY station_id ORDER BY distance_km, city, lat, lng, latitude, longitude
) = 1
