"""Text classification and keyword lookup with naive Bayes on Spark."""
