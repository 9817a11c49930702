"""Bronze, silver and gold PySpark jobs for a developer portal's application report."""
