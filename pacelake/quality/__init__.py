"""Data quality: expectation suites that validate pipeline runs, and audits for diagnosing data issues."""
