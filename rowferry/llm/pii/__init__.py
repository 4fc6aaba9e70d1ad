"""Detect and redact PII: regexes generate candidate spans, and boosted trees classify them."""
