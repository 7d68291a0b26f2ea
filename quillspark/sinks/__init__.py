"""Publishing steps: files, dated partitions, catalog tables and JDBC targets."""
