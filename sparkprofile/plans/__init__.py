"""Jobs, suites, reports and the run history built from the operators."""
