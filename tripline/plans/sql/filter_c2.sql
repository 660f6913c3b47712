-- uses: c2_hits
SELECT * FROM c2_hits
