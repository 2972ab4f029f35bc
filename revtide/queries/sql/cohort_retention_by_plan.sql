SELECT * EXCLUDE (is_split, base_cents, tenths) FROM retention_cells WHERE is_split
