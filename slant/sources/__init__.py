"""Table sources and sinks: Parquet tables and headed multiline CSV."""

from slant.sources.schemas import INCOMING_ARTICLES_SCHEMA, NEWS_ARTICLES_SCHEMA, RUN_CONFIGS_SCHEMA
from slant.sources.tables import read_table, stream_table, table_path

__all__ = [
    "INCOMING_ARTICLES_SCHEMA",
    "NEWS_ARTICLES_SCHEMA",
    "RUN_CONFIGS_SCHEMA",
    "read_table",
    "stream_table",
    "table_path",
]
