-- The edits from each unknown city to each gazetteer name. DuckDB's distance counts bytes, so each
-- character is first replaced by a one-byte stand-in: its position among the pair's characters.
-- uses: stray_cities
WITH names AS (
    SELECT DISTINCT lower(trim(city, ' ')) AS name FROM city_gazetteer WHERE city IS NOT NULL
)
SELECT city_clean,
       name,
       levenshtein(
           array_to_string([chr(instr(letters, c)::INT) FOR c IN stray_letters], ''),
           array_to_string([chr(instr(letters, c)::INT) FOR c IN name_letters], '')
       )::INT AS edits
FROM (
    SELECT *, array_to_string(list_distinct(stray_letters || name_letters), '') AS letters
    FROM (SELECT *, regexp_extract_all(city_clean, '(?s).') AS stray_letters FROM stray_cities),
         (SELECT *, regexp_extract_all(name, '(?s).') AS name_letters FROM names)
)
