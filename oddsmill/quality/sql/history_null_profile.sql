WITH counts AS (
    UNPIVOT (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM odds_history)
    ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE filled
)
SELECT column_name, total_rows - filled AS null_rows, total_rows,
       column_name NOT IN ('batb_odds', 'batb_amount', 'batl_odds', 'batl_amount') AS required,
       NOT (required AND null_rows > 0) AS passed
FROM counts
