"""Report-level compositions of operators, one module per report family."""
