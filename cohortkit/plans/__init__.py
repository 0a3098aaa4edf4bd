"""Jobs over the shop-analytics tables: each function takes a Spark session
and the folder holding the Parquet tables and returns a DataFrame. Reference
SQL constants beside a job state the same result in plain SQL over the tables
as named views."""
