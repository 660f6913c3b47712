-- uses: key_theft_hits
SELECT * FROM key_theft_hits
