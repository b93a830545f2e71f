"""Brute-force reference implementations of each query, in plain Python that shares no code with the library."""
