-- Records of landed files in the landed raw quote layout (landed_at of the file).
WITH records AS (
    SELECT landed_at, unnest(regexp_extract_all(body, {json_object_pattern})) AS record
    FROM landed_files
)
SELECT
{raw_record_fields},
    landed_at
FROM records
