"""Jobs that maintain persisted tables: loads, merges, restatements and backfills.

Each job is idempotent and can be rerun after completion or interruption. Its tables are stored in
``store_dir``; if omitted, the job starts from scratch in a new directory under the cluster's shared directory.
"""
