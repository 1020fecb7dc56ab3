"""cartelera: event-listing analytics on Spark.

Turns raw fetch payloads into a validated catalog of local events, answers
chat requests against that catalog, throttles and redacts error alerts, and
computes the usage, latency and reliability KPIs of the resulting logs.

Every operator is a ``DataFrame -> DataFrame`` function; jobs in
``cartelera.plans`` load tables, chain operators and write results.
"""

__all__ = ["schemas"]
