-- uses: critical_alerts_job
SELECT * FROM critical_alerts_job
