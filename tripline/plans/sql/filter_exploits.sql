-- uses: exploit_hits
SELECT * EXCLUDE (hostname, threat_actor) FROM exploit_hits
