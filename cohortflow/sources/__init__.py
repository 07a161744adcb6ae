"""Raw drop tables, landing, snapshots and typed reads."""
