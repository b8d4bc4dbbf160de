"""Structured Streaming: exactly-once landing of extracts and links, and live verdicts."""

from stagecheck.streaming.feeds import merged_summary, owner_verdicts, start_summary_stream, well_verdicts
from stagecheck.streaming.ledger import BatchLedger
from stagecheck.streaming.links import landed_links, link_verdicts, start_link_stream

__all__ = [
    "BatchLedger",
    "landed_links",
    "link_verdicts",
    "merged_summary",
    "owner_verdicts",
    "start_link_stream",
    "start_summary_stream",
    "well_verdicts",
]
