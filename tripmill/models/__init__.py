"""Statistical models of typical trips, used for imputation and anomaly detection."""
