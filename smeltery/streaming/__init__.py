"""Streams that keep tables up to date and can be stopped and restarted at any point."""
