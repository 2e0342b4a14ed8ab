"""End-to-end jobs: batch analyses over stored tables, snapshot ingest and
the traffic report."""
