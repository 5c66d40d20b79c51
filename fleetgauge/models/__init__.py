"""Models trained on the readings: forecasting, early warning, workload classification and anomaly scoring."""
