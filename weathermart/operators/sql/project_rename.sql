-- The gazetteer's names and positions.
SELECT city, lat AS city_lat, lng AS city_lng FROM city_gazetteer
