"""Maintenance jobs that repair or clean up a store while keeping earlier versions readable."""
