-- `balance_text` is left out: DuckDB spells doubles differently.
SELECT account, sum(movement) AS balance, count(*) AS movements
FROM keyed_movements
GROUP BY account
