-- needs: history_faults, history_duplicates, odds_outliers
WITH last_run AS (
    SELECT * FROM quality_checkpoints ORDER BY run_id DESC LIMIT 1
), checks(check_name, observed, previous) AS (
    SELECT 'row_growth', count(*), coalesce((SELECT last_count FROM last_run), 0) FROM odds_history
    UNION ALL
    SELECT 'freshness', max(timestamp), coalesce((SELECT last_time FROM last_run), 0)
    FROM odds_history
    UNION ALL SELECT 'not_null', count(*), NULL FROM history_faults WHERE has_null
    UNION ALL SELECT 'duplicates', count(*), NULL FROM history_duplicates
    UNION ALL SELECT 'market_id_format', count(*), NULL FROM history_faults WHERE bad_market_id
    UNION ALL SELECT 'epoch_range', count(*), NULL FROM history_faults WHERE bad_times[1]
    UNION ALL SELECT 'outliers', count(*), NULL FROM odds_outliers
)
SELECT *, (CASE WHEN previous IS NULL THEN observed = 0 ELSE observed > previous END) IS TRUE
          AS passed
FROM checks
