"""Raw exports: declared schemas, readers and normalization."""

from pulsekit.sources.raw import (
    RAW_SCHEMAS,
    RAW_TABLES,
    Tables,
    load_reaction_log,
    load_tables,
    normalize,
    normalize_comments,
    normalize_reactions,
    normalize_roster,
    normalize_votes,
    read_raw,
)

__all__ = [
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "Tables",
    "load_reaction_log",
    "load_tables",
    "normalize",
    "normalize_comments",
    "normalize_reactions",
    "normalize_roster",
    "normalize_votes",
    "read_raw",
]
