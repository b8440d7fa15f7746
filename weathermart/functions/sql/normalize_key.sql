-- Each retail row's city and its key.
SELECT city, lower(trim(city, ' ')) AS city_clean FROM retail_transactions
