"""Jobs and reports built from the operators, with one package per domain."""
