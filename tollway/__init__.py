"""Expressway congestion tolling on Apache Spark.

The package turns a table (or stream) of vehicle position reports and account
requests into segment statistics, accident alerts, congestion tolls, toll
charges, account balances and daily-expenditure answers.  Every operator is a
plain ``DataFrame -> DataFrame`` function so that Catalyst can optimise the
composed plan as one unit.
"""

__all__ = ["schema"]
