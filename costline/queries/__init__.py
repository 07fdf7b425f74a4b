"""Predefined queries that take a SparkSession and a data directory and return a DataFrame.

Queries only wire input tables to operators and jobs. Those that write output use a new
subdirectory of the shared directory; call the jobs in ``costline.plans`` and
``costline.streaming`` directly to choose the output path.

Queries that can be expressed in plain SQL have a reference ``<query>.sql`` file next to
them. The tests run it in DuckDB and compare the results.
"""
