"""Readers and writers: lab tables, raw files, stored results and shared scratch space."""
