"""Multi-step jobs that admit orders and apply requests, writing new table versions."""
