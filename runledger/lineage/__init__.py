"""Data lineage: track the runs, tools and code versions that produced each dataset version."""
