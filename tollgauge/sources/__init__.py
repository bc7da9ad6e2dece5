"""sources of tollgauge."""
