-- requires: stored_epochs
SELECT epoch, h AS hour,
       CASE WHEN h < 8 THEN 'ASIA' WHEN h < 13 THEN 'LONDON' WHEN h < 22 THEN 'NEW_YORK' ELSE 'OFF' END AS session,
       h BETWEEN 7 AND 9 AS is_london_killzone, h BETWEEN 12 AND 14 AS is_ny_killzone,
       h BETWEEN 13 AND 15 AS is_london_ny_overlap
FROM (SELECT epoch, CAST(hour(epoch_ms(ms)) AS INT) AS h FROM stored_epochs) e
