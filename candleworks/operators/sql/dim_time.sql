-- requires: checked_rows
-- Time dimension over the distinct epoch-ms values of valid raw rows.
SELECT epoch, t AS utc_timestamp, CAST(t AS DATE) AS date, CAST(year(t) AS INT) AS year,
       CAST(month(t) AS INT) AS month, CAST(day(t) AS INT) AS day, CAST(hour(t) AS INT) AS hour,
       CAST(minute(t) AS INT) AS minute, CAST(weekofyear(t) AS INT) AS iso_week,
       CAST(isodow(t) - 1 AS INT) AS weekday, isodow(t) >= 6 AS is_weekend,
       CASE WHEN hour(t) < 8 THEN 'ASIA' WHEN hour(t) < 13 THEN 'LONDON' WHEN hour(t) < 22 THEN 'NEW_YORK' ELSE 'OFF' END AS session,
       hour(t) BETWEEN 7 AND 9 AS is_london_killzone, hour(t) BETWEEN 12 AND 14 AS is_ny_killzone,
       hour(t) BETWEEN 13 AND 15 AS is_london_ny_overlap
FROM (SELECT DISTINCT ms AS epoch, epoch_ms(ms) AS t FROM checked_rows WHERE is_valid) e
