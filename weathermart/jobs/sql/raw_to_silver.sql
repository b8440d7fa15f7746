-- What the silver job must store.
-- uses: sales_weather
SELECT * FROM sales_weather
