"""DataFrame -> DataFrame operators: cleaning, scoring, reconciliation, risk rules and reports."""
