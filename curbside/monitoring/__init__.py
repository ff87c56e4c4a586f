"""Table monitoring: metrics, anomaly detection, schema drift and the run log."""
