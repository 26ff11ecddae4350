"""Structured Streaming jobs over survey response lines.

Streams read Parquet files with the export's declared schema. Every query
keeps its progress in a checkpoint folder, so a stopped query resumes where it
left off: file sinks commit each micro-batch exactly once, and aggregate sinks
write each micro-batch's changed rows to a folder named by the batch id, so a
replayed batch overwrites its own output instead of adding to it.
"""
