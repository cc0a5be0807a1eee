"""DataFrame -> DataFrame jobs over the source table and the monitoring stores."""
