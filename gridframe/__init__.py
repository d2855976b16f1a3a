"""gridframe: Spark jobs for European electricity-market data.

The package turns landed market payloads (XML, JSON, delimited and
fixed-width text, ZIP archives) into typed time series, stores them
idempotently, conforms time zones and codes, reconciles overlapping
publishers and derives net generation, demand, prices, cross-border
exchanges and import positions.  Every operator is a plain function from
DataFrames to a DataFrame, so jobs compose into one lazy Catalyst plan.
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming"]
