"""Column expressions shared by the operators: exact decimals, timezone-naive timestamps and text."""
