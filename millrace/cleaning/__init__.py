"""ETL from raw exports to processed tables: read, fill missing values, deduplicate, enrich and compute KPIs."""
