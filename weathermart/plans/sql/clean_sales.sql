-- The sales, numbered from 101 by date and then by their other columns.
-- uses: distinct_sales
SELECT *,
       'transc_' || (100 + row_number() OVER (
           ORDER BY capture_date, supermarket_name, product_name, category_name, unit,
                    price_gbp, price_unit_gbp, city
       )) AS transc_id
FROM distinct_sales
