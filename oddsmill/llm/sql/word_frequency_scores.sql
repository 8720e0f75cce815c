-- needs: lowered_documents
WITH folds AS (
    -- CRC-32 of the id's digits, one bit at a time: a digit's byte, then seven zeros.
    SELECT doc_id, text,
           xor(list_reduce(
               flatten([[ascii(digit)::BIGINT, 0, 0, 0, 0, 0, 0, 0]
                        FOR digit IN string_split(doc_id::VARCHAR, '')]),
               lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384),
               4294967295), 4294967295) % 7 = 2 AS held_out
    FROM lowered_documents
), tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM folds
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c), 0) + count(*) + 1 FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
