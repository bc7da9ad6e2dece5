"""functions of tollgauge."""
