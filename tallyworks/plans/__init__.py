"""Jobs and reports, organized by business domain.

In each domain package, ``tables`` defines the table schemas, ``queries`` runs each job or report on a
directory of Parquet inputs, and ``sql`` provides the equivalent DuckDB SQL for the tests. The other
modules implement the business logic as DataFrame transformations.
"""
