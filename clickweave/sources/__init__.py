"""Table scans and sinks, broker-message decoding and JSON encoding of events."""

from clickweave.sources.messages import decode_messages, encode_events_json
from clickweave.sources.tables import read_source, read_table, write_table

__all__ = [
    "decode_messages",
    "encode_events_json",
    "read_source",
    "read_table",
    "write_table",
]
