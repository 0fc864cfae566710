"""podlake: a Spark warehouse for a podcast and video recording service.

Raw landing tables (accounts, studios, recording sessions, participants and
subscriptions) are deduplicated and typed into silver tables, modelled as a
star schema, and served as KPIs, analytics, quality checks and streams. Every
job is a Spark DataFrame or Structured Streaming plan.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
