"""Where data comes from and goes to: watched folders and message topics."""
