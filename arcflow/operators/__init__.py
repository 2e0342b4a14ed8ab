"""DataFrame -> DataFrame analyses of readings, catalog entries and landed
snapshot files."""
