-- The bronze rows that validation drops.
-- Uses: bronze_rows
SELECT * FROM bronze_rows WHERE failed_columns != ''
