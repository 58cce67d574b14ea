"""Readers for the landed tables and streams, and the sinks the jobs write."""
