"""Jobs and reports: the ETL from raw quotes to processed ticks, and the SQL
reports over the processed table."""
