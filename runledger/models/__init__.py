"""Models fitted to the results: tool bias, reject risk, surrogates, cell clustering and run anomaly detection."""
