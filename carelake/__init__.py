"""Typed, multi-tenant healthcare warehouse on Spark.

The package loads landing extracts into typed warehouse tables driven by declarative
table specs, and runs the warehouse's analytic, quality and streaming jobs on the
DataFrame API.
"""

__version__ = "0.1.0"
