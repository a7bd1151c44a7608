-- The typed catalogue.
SELECT * FROM stg_products
