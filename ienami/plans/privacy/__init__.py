"""Jobs that mask and redact personally identifiable information (PII)."""
