-- needs: history_faults
SELECT * EXCLUDE (bad_times), list_contains(bad_times, true) AS bad_epoch
FROM history_faults
WHERE has_null OR bad_market_id OR bad_epoch
