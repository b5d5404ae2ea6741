"""Jobs built from the operators: marts, analyses, loads, checks and reports."""
