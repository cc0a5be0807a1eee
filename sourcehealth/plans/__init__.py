"""Multi-step jobs that write the monitoring stores."""
