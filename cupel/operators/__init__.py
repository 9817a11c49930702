"""Generic DataFrame operators that are independent of the application report."""
