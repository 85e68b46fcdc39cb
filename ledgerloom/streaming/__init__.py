"""File-stream ingestion with Structured Streaming: landing order files and the
parent's fact files are consumed once each (the stream checkpoint plus a delivery
log), and each micro-batch refreshes only the fact months it touches."""
