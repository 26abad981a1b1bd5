-- needs: current_config
SELECT symbol, bool_or(is_default) AS is_default
FROM (
    SELECT unnest(defaults) AS symbol, true AS is_default FROM current_config
    UNION ALL
    SELECT unnest(extras) AS symbol, false AS is_default FROM current_config
)
GROUP BY symbol
