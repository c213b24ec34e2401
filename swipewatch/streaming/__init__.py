"""Structured Streaming jobs that update stored tables as payments and reports arrive.

Every ``start_*`` function accepts ``interval`` and ``state_partitions`` as ``options``; see :mod:`.sink`.
"""
