"""Jobs and reports built from the operators: silver, gold and analytics."""
