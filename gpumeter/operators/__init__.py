"""DataFrame -> DataFrame building blocks: facts, rollups, billing, reports and statistics."""
