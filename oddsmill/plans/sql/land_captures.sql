-- needs: feed_messages
SELECT 'Streams' AS folder, body FROM feed_messages
UNION ALL
SELECT 'MatchInfos', body FROM catalogue_responses
WHERE json_valid(body) AND regexp_matches(body, '^\s*\{')
