"""operators of tollgauge."""
