"""Structured Streaming jobs that incrementally update the model's tables as orders and subscription changes arrive.

The jobs use no watermarks, so late-arriving orders are never dropped. Each job can be stopped at any point and
restarted on the same folder without losing or duplicating input.
"""
