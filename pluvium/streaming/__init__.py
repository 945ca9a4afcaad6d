"""Structured Streaming versions of the incremental jobs.

Streams read newly landed files, and each micro-batch updates tables kept
under a state folder. Tables are merge-on-read: a micro-batch writes the
rows it changed under its own batch partition, replacing that partition if
the batch is replayed after a failure, and readers keep the latest batch's
row per key. Replays therefore never duplicate a key, late rows update the
rows they belong to, and the stream can restart from its checkpoint at any
point.
"""
