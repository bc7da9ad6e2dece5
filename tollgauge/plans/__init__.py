"""plans of tollgauge."""
