"""DataFrame transformations for detection, correlation, threat hunting and reporting."""
