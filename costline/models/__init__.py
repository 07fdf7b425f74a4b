"""Forecasting and classification models, with features built in Spark SQL and fitted with MLlib."""
