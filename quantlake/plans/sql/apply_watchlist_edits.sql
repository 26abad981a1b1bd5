-- needs: current_config parse_ticker_text
-- The last action naming a symbol decides whether it stays in the extras.
SELECT symbol, bool_or(is_default) AS is_default
FROM (
    SELECT unnest(defaults) AS symbol, true AS is_default FROM current_config
    UNION ALL
    SELECT symbol, false AS is_default
    FROM (
        SELECT symbol, arg_max(action, k) AS last_action
        FROM (
            SELECT unnest(extras) AS symbol, 'add' AS action, -9223372036854775808 AS k FROM current_config
            UNION ALL
            SELECT symbol, lower(trim(action)), edit_id FROM parse_ticker_text
        )
        WHERE action IN ('add', 'remove')
        GROUP BY symbol
    )
    WHERE last_action = 'add'
)
GROUP BY symbol
