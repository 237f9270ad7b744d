"""sensorfuse: Spark-native fusion and analytics for air-quality sensing networks.

Sites run particulate-matter (PM) sensors, weather sensors and daytime cameras that
report at different rates. This package aligns those feeds on UTC time windows,
builds the 5-minute and hourly fused tables, and offers the data work around them:
validation, enrichment, capture-log parsing, coverage and quality reports,
incremental refresh and streaming fusion. Everything is expressed with the
DataFrame and Structured Streaming APIs so Catalyst plans it and it scales out.
"""

__all__ = ["catalog", "session"]
