"""Streaming jobs that update a table as files arrive in a landing directory.

Each job stores its checkpoint alongside its table, so restarting with the same location resumes it.
No job uses a watermark: late rows are never dropped, and results don't depend on arrival order,
micro-batch boundaries or restarts.
"""
