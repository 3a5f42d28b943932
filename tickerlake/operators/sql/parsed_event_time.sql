-- Event time text parsed as ISO-8601 with optional fraction and offset, in UTC.
CASE
    WHEN regexp_full_match(timestamp,
         '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?([+-]\d{2}:\d{2}|Z)')
    THEN timezone('UTC', try_strptime(replace(timestamp, 'Z', '+00:00'),
         ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']))
END
