"""Jobs that write: fused table sinks, refreshes, landing of uploads and incremental upkeep."""
