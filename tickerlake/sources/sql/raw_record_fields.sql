-- The 19 raw quote fields of a JSON record text column named record: text
-- fields take any scalar's text, double fields any number, bigint fields
-- integral numbers, booleans true/false; anything else is null.
    record ->> '$.ticker' AS ticker,
    record ->> '$.timestamp' AS "timestamp",
    CASE WHEN json_type(record, '$.open') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(record ->> '$.open' AS DOUBLE) END AS open,
    CASE WHEN json_type(record, '$.high') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(record ->> '$.high' AS DOUBLE) END AS high,
    CASE WHEN json_type(record, '$.low') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(record ->> '$.low' AS DOUBLE) END AS low,
    CASE WHEN json_type(record, '$.close') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(record ->> '$.close' AS DOUBLE) END AS close,
    CASE WHEN json_type(record, '$.volume') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(record ->> '$.volume' AS BIGINT) END AS volume,
    CASE WHEN json_type(record, '$.market_cap') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(record ->> '$.market_cap' AS BIGINT) END AS market_cap,
    CASE WHEN json_type(record, '$.pe_ratio') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(record ->> '$.pe_ratio' AS DOUBLE) END AS pe_ratio,
    record ->> '$.sector' AS sector,
    record ->> '$.industry' AS industry,
    CASE WHEN json_type(record, '$.fifty_two_week_high') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(record ->> '$.fifty_two_week_high' AS DOUBLE) END AS fifty_two_week_high,
    CASE WHEN json_type(record, '$.fifty_two_week_low') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(record ->> '$.fifty_two_week_low' AS DOUBLE) END AS fifty_two_week_low,
    CASE WHEN json_type(record, '$.moving_avg_50') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(record ->> '$.moving_avg_50' AS DOUBLE) END AS moving_avg_50,
    CASE WHEN json_type(record, '$.moving_avg_200') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(record ->> '$.moving_avg_200' AS DOUBLE) END AS moving_avg_200,
    record ->> '$.source' AS source,
    record ->> '$.pipeline_version' AS pipeline_version,
    CASE WHEN json_type(record, '$.above_50ma') = 'BOOLEAN' THEN CAST(record ->> '$.above_50ma' AS BOOLEAN) END AS above_50ma,
    CASE WHEN json_type(record, '$.position_in_52w_range') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(record ->> '$.position_in_52w_range' AS DOUBLE) END AS position_in_52w_range
