"""Models trained on the Silver table with Spark ML."""
