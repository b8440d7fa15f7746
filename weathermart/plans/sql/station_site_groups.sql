-- Sites as the transitive closure of all pairs of stations within half a kilometre.
-- uses: parse_station_file
WITH RECURSIVE spots AS (
    SELECT DISTINCT station_id, radians(latitude::DOUBLE) AS lat, radians(longitude::DOUBLE) AS lon
    FROM parse_station_file
    WHERE station_id <> '' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), links AS MATERIALIZED (
    SELECT DISTINCT a.station_id AS source, b.station_id AS target
    FROM spots AS a JOIN spots AS b ON b.lat BETWEEN a.lat - 1e-4 AND a.lat + 1e-4
    WHERE 2 * 6371e0 * asin(sqrt(least(1,
        sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2
    ))) <= 0.5
), reached (station_id, other) AS (
    SELECT * FROM links
    UNION
    SELECT station_id, target FROM reached JOIN links ON source = other
)
SELECT station_id, min(other) AS site_id, count(*) AS site_size FROM reached GROUP BY station_id
