"""Structured Streaming jobs over incoming article deliveries.

A delivery is identified by ``(article_id, ingested_at)``; re-delivered
copies are dropped with streaming de-duplication state (no watermark, so a
late or out-of-order delivery is never discarded).  All queries keep their
progress in a checkpoint folder and write through exactly-once sinks (the
file sink, or ``foreachBatch`` writes keyed by batch id), so a stopped job
resumes where it left off without losing or repeating output.
"""
