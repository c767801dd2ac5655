-- `receipt` is left out: DuckDB spells doubles differently.
SELECT msg_partition, msg_offset, user_id, movement AS balance
FROM valid_movements
