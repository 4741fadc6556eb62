"""Jobs: each takes a session and a folder of tables and returns a DataFrame.

The functions here wire sources and operators into the published queries;
writers next to them store results as partitioned Parquet.
"""
