"""Writing plans: the stored tables, daily loads and backfills, incremental refresh, reports and exports."""
