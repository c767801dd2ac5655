SELECT msg_partition, msg_offset, msg_ts, account,
       CASE WHEN balance_after < 0 THEN 'overdrawn' ELSE 'recovered' END AS alert,
       balance_after AS balance
FROM keyed_movements
QUALIFY (balance_after < 0)
     <> (lag(balance_after, 1, 0) OVER (PARTITION BY account ORDER BY seq) < 0)
