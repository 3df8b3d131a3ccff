"""Models fitted to survey data: deterioration, failure risk, pavement index and traffic patterns."""
