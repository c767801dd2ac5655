SELECT msg_partition, msg_offset, account, movement, seq, balance_after AS balance
FROM keyed_movements
