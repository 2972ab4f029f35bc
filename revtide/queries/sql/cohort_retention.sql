SELECT * EXCLUDE (is_split, entry_plans, base_cents, tenths) FROM retention_cells WHERE NOT is_split
