-- Rows of quotes_raw breaking each record rule.  NaN is detected with isfinite,
-- which DuckDB evaluates reliably inside pushed-down filters.
WITH flags AS (
    SELECT
        (ticker IS NULL OR timestamp IS NULL OR open IS NULL OR high IS NULL OR low IS NULL
         OR close IS NULL OR volume IS NULL) AS required_fields,
        ((open IS NOT NULL AND ((NOT isfinite(open) AND open <> 'Infinity'::DOUBLE) OR open <= 0))
         OR (high IS NOT NULL AND ((NOT isfinite(high) AND high <> 'Infinity'::DOUBLE) OR high <= 0))
         OR (low IS NOT NULL AND ((NOT isfinite(low) AND low <> 'Infinity'::DOUBLE) OR low <= 0))
         OR (close IS NOT NULL AND ((NOT isfinite(close) AND close <> 'Infinity'::DOUBLE) OR close <= 0))) AS prices_positive,
        (high IS NOT NULL AND low IS NOT NULL AND high < low) AS high_not_below_low,
        (volume IS NOT NULL AND volume <= 0) AS volume_positive,
        (ticker IS NOT NULL AND ticker <> upper(ticker)) AS ticker_upper_case,
        (source IS NULL OR source <> 'market_feed') AS source_expected,
        (pipeline_version IS NULL OR pipeline_version = '') AS version_present,
        (position_in_52w_range IS NOT NULL
         AND (position_in_52w_range < 0 OR position_in_52w_range > 100)) AS position_in_range
    FROM quotes_raw
)
SELECT rule, violations FROM (
    SELECT 'required_fields' AS rule, count(*) FILTER (WHERE required_fields) AS violations FROM flags
    UNION ALL SELECT 'prices_positive', count(*) FILTER (WHERE prices_positive) FROM flags
    UNION ALL SELECT 'high_not_below_low', count(*) FILTER (WHERE high_not_below_low) FROM flags
    UNION ALL SELECT 'volume_positive', count(*) FILTER (WHERE volume_positive) FROM flags
    UNION ALL SELECT 'ticker_upper_case', count(*) FILTER (WHERE ticker_upper_case) FROM flags
    UNION ALL SELECT 'source_expected', count(*) FILTER (WHERE source_expected) FROM flags
    UNION ALL SELECT 'version_present', count(*) FILTER (WHERE version_present) FROM flags
    UNION ALL SELECT 'position_in_range', count(*) FILTER (WHERE position_in_range) FROM flags
)
