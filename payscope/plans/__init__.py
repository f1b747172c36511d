"""Multi-step runs built from the operators: loads, appends and report suites."""
