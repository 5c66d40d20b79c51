"""Fleet reports: utilization, health, capacity, time series and anomalies."""
