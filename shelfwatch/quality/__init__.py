"""Data quality monitors and audits for fetch failures, layout drift, silent parser failures and anomalies."""
