-- needs: clean_filings
SELECT * FROM clean_filings WHERE activity_type = 'PROD' AND product_type <> 'WATER'
