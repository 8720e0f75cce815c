WITH sports AS (
    SELECT unnest(from_json(
        CASE WHEN json_valid(body) THEN body END,
        '{"result": [{"eventType": {"id": "VARCHAR", "name": "VARCHAR"}}]}'
    ).result).eventType AS sport
    FROM sport_responses
)
SELECT DISTINCT sport.id AS eventtype_id, sport.name AS eventtype_name
FROM sports
WHERE sport.id IS NOT NULL AND sport.name IN ('Tennis', 'Cricket', 'Australian Rules')
