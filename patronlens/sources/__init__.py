"""Reading and writing: raw tables, CSV files, dated snapshots, JDBC and the landing folder."""
