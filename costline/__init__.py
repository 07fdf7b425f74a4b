"""Planned-versus-actual cost analytics for project portfolios, on PySpark."""
