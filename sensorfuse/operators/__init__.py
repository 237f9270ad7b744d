"""DataFrame-to-DataFrame operators; each takes prepared feeds and returns a result."""
