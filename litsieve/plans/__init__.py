"""Predefined literature review queries, each taking a SparkSession and a data directory.

Queries set the parameters (keywords, years, patterns) and delegate to operators and jobs. Those
that write data use a new store under `spark.checkpoint.dir`. Each module has a companion `*_sql`
module with equivalent DuckDB SQL, and the tests compare their results.
"""
