"""Structured Streaming versions of the load: fact, latest customer, daily revenue.

Extract lines arrive as files in a source folder.  Each job reads them with
``readStream``; progress (which files went into which micro-batch) lives in the
query's checkpoint folder, so a restart resumes exactly where it stopped.
Outputs are written per micro-batch into a folder named by the batch id and
replaced if the batch is replayed, so a replay after a crash adds nothing
twice.
"""
