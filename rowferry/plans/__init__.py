"""CRM migration batch jobs. Each takes a SparkSession and the directory of source tables."""
