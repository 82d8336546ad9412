"""The analyses.  Each module holds DataFrame functions, ``run_*`` entry points
that read an export folder, and DuckDB SQL that states the same result
independently (used by the test-suite as a differential check)."""
