"""MLlib models for malicious requests, compromised hosts, peer groups and behavioural anomalies."""
