"""Streaming jobs that incrementally update stored tables as new files arrive in the source folder.

Each run processes the new files in micro-batches and then stops. Rerunning on the same target, on a schedule or after
a failure, resumes from the checkpoint. There are no watermarks: late data is never dropped, and the result does not
depend on the order or size of the batches.
"""
