"""Test the built-in jobs on sample tables against SQL or brute-force reference implementations."""
