-- uses: webshell_hits
SELECT * FROM webshell_hits
