SELECT DISTINCT edit_id, action, symbol
FROM (
    SELECT edit_id, action,
           upper(regexp_replace(unnest(string_split(tickers_text, ',')), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) AS symbol
    FROM ticker_edits
)
WHERE symbol <> ''
