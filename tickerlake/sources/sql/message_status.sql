-- Messages with their decoded text (null for invalid UTF-8) and a bad reason.
WITH decoded AS (
    SELECT *, try(decode(data)) AS record FROM quote_messages
)
SELECT *,
       CASE WHEN data IS NOT NULL AND record IS NULL THEN 'encoding'
            WHEN record IS NOT NULL
                 AND regexp_full_match(record, '\s*' || {json_object_pattern} || '\s*')
                 AND json_valid(record) THEN NULL
            ELSE 'json' END AS reason
FROM decoded
