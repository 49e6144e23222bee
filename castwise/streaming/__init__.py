"""Structured Streaming versions of the command jobs.

The action log is read as a file stream; each micro-batch is deduplicated by seq in
Spark's state store (so a redelivered copy counts once however late it arrives) and then
handed to ``foreachBatch``, where the batch operators of ``castwise.operators`` run against
the state left by earlier batches. State and sink output are written per batch id, so a
replayed batch after a restart overwrites its own output instead of appending twice.
"""
