-- The newest watchlist config, entries trimmed and upper-cased, NULL lists empty.
SELECT
    list_filter(list_transform(coalesce(default_tickers, []),
        lambda x: upper(regexp_replace(x, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'))), lambda x: x IS NOT NULL AND x <> '') AS defaults,
    list_filter(list_transform(coalesce(extra_tickers, []),
        lambda x: upper(regexp_replace(x, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'))), lambda x: x IS NOT NULL AND x <> '') AS extras
FROM ticker_config
ORDER BY config_version DESC
LIMIT 1
