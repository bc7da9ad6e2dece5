"""Jobs over traffic lines that arrive bit by bit."""
