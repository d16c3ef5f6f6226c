"""Features, forecasts, clusters and classifiers built with Spark ML."""
