"""Readers and writers: input tables, export files, scratch space and the warehouse."""
