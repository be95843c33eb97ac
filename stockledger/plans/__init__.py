"""Jobs: each reads the tables it needs from a folder of Parquet tables and returns
the resulting DataFrame (jobs that publish files also write them)."""
