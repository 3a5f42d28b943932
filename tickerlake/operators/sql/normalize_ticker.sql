-- Distinct raw ticker texts and their normalised form.
SELECT DISTINCT ticker AS raw_ticker, upper(trim(ticker, ' ')) AS ticker
FROM quotes_raw
WHERE ticker IS NOT NULL
