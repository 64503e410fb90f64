"""Structured Streaming jobs: history loading, latest values and priority arrays kept current.

Each stream reads a table as a file stream, and its sink merges every
micro-batch into a versioned table by key with a rule that is a maximum per
key.  Applying a micro-batch twice (a restart after a failure) therefore leaves
the table as it was, and the stream checkpoint makes sure no input file is
skipped.
"""
