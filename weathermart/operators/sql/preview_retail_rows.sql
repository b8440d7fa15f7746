-- The first twenty retail rows.
SELECT row_number() OVER (
           ORDER BY capture_date, supermarket_name, product_name, category_name, unit,
                    price_gbp, price_unit_gbp, city
       )::INT AS row_no,
       *
FROM retail_transactions
QUALIFY row_no <= 20
