-- uses: actor_metrics_job
SELECT * FROM actor_metrics_job
