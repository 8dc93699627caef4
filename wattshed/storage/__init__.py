"""Output storage: CSV reports, incrementally updated Parquet tables and the cluster's shared folder."""
