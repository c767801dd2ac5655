-- The folded list holds the total, the accepted and declined counts and the declined amount.
SELECT account, state[1] AS balance, CAST(state[2] AS BIGINT) AS accepted,
       CAST(state[3] AS BIGINT) AS declined, state[4] AS declined_amount
FROM (
    SELECT account,
           list_reduce(
               list([movement] ORDER BY seq),
               lambda s, m: CASE WHEN s[1] + m[1] < 0 THEN [s[1], s[2], s[3] + 1, s[4] + m[1]]
                                 ELSE [s[1] + m[1], s[2] + 1, s[3], s[4]] END,
               CAST([0, 0, 0, 0] AS DOUBLE[])) AS state
    FROM keyed_movements
    GROUP BY account
)
