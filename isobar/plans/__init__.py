"""End-to-end loads: strict and tolerant monthly ETL, incremental merges and upserts."""
