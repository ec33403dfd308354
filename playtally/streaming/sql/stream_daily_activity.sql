-- uses: by_date
SELECT * FROM by_date
