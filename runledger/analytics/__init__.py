"""Analysis of stored results: metrics, yield, power-performance-area and tool releases."""
