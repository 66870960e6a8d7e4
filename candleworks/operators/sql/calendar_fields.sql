-- requires: stored_epochs
SELECT epoch, CAST(t AS DATE) AS date, CAST(year(t) AS INT) AS year, CAST(month(t) AS INT) AS month,
       CAST(day(t) AS INT) AS day, CAST(hour(t) AS INT) AS hour, CAST(minute(t) AS INT) AS minute,
       CAST(weekofyear(t) AS INT) AS iso_week, CAST(isodow(t) - 1 AS INT) AS weekday, isodow(t) >= 6 AS is_weekend
FROM (SELECT epoch, epoch_ms(ms) AS t FROM stored_epochs) e
