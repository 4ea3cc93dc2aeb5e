"""DataFrame operators: staging, checks, verdicts, diagnosis, audits and reports."""
