WITH tokens AS (
    SELECT doc_id,
        xor(list_reduce(
            flatten([[ascii(digit), -1, -1, -1, -1, -1, -1, -1, -1] FOR digit IN string_split(doc_id::VARCHAR, '')])::BIGINT[],
            lambda crc, step: CASE WHEN step >= 0 THEN xor(crc, step) ELSE xor(crc >> 1, (crc & 1) * 3988292384) END,
            4294967295
        ), 4294967295) % 7 = 2 AS held_out,
        unnest(list_append(regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ), '')) AS token
    FROM documents
), counts AS (SELECT token, count(*) AS times FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(times) AS n_known,
    (SELECT count(*) FROM tokens WHERE NOT held_out) AS train_tokens,
    fsum(log10((coalesce(times, 0) + 1) / (SELECT coalesce(sum(times), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
