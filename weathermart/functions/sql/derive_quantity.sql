-- The units bought in each retail row.
SELECT price_gbp,
       price_unit_gbp,
       try_cast(ceil(price_gbp / nullif(price_unit_gbp, 0)) AS BIGINT) AS quantity
FROM retail_transactions
