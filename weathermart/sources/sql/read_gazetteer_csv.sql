-- What must come back from the gazetteer's CSV when its types are declared.
SELECT city, lat, lng FROM city_gazetteer
