"""Structured Streaming jobs. Each ``start_*`` function returns the running query.

No job uses a watermark, so late-arriving grades are never dropped. With a trigger interval in ``every``
(such as ``"1 minute"``), a query runs until stopped; otherwise it processes the available data and
terminates. Restarting it on the same folder resumes from its checkpoint.
"""
