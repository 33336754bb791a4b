-- all_types keeps every row and column: its floating columns hold fractions or values beyond 64 bits.
SELECT * FROM all_types
