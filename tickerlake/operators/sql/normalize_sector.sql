-- Distinct raw sector texts and their title-cased form.
SELECT DISTINCT sector AS raw_sector,
       array_to_string(list_transform(string_split(lower(sector), ' '),
                       lambda w: upper(w[1:1]) || w[2:]), ' ') AS sector
FROM quotes_raw
WHERE sector IS NOT NULL
