-- requires: stored_epochs
SELECT epoch, unit, ms, epoch_ms(ms) AS utc_timestamp FROM stored_epochs
