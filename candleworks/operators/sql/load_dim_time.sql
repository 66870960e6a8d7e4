-- requires: checked_rows, dim_time
SELECT * FROM dim_time
