-- uses: delivered_rows
SELECT * FROM delivered_rows WHERE night = 1
