"""Tables maintained incrementally by Structured Streaming.

Each table is a class with ``start(stream)`` and ``read()``. Its folder holds both the data and the
streaming checkpoint, so restarting with the same folder resumes the query. Late updates are never
dropped, and the final result does not depend on arrival order, batching or restarts.
"""
