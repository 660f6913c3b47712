-- uses: hits
SELECT signal, record_id, timestamp AS hit_time, hostname, indicator FROM hits
