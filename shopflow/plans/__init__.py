"""Jobs over a folder of shop tables: each reads ``<root>/<table>.parquet``,
runs operators, writes what the job must store, and returns a DataFrame."""
