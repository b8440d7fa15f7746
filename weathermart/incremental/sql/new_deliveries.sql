-- The first arrival of each delivered sale that the snapshot lacks.
-- uses: complete_deliveries
SELECT *
FROM complete_deliveries
ANTI JOIN retail_transactions USING (
    supermarket_name, product_name, category_name, unit, price_gbp, price_unit_gbp,
    capture_date, city
)
QUALIFY row_number() OVER (
    PARTITION BY supermarket_name, product_name, category_name, unit, price_gbp, price_unit_gbp,
                 capture_date, city
    ORDER BY landed_at, file_name, line_no
) = 1
