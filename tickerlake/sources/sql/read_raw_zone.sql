-- Raw-zone records with their folder values and typed fields.
WITH records AS (
    SELECT file_id, path, unnest(regexp_extract_all(body, {json_object_pattern})) AS record
    FROM landed_files
)
SELECT file_id,
       TRY_CAST(regexp_extract(path, '(?:^|/)year=(\d+)(?:/|$)', 1) AS INTEGER) AS year,
       TRY_CAST(regexp_extract(path, '(?:^|/)month=(\d+)(?:/|$)', 1) AS INTEGER) AS month,
       TRY_CAST(regexp_extract(path, '(?:^|/)day=(\d+)(?:/|$)', 1) AS INTEGER) AS day,
       TRY_CAST(regexp_extract(path, '(?:^|/)hour=(\d+)(?:/|$)', 1) AS INTEGER) AS hour,
{raw_record_fields}
FROM records
