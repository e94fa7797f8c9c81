"""Readers and writers: raw record tables, landed CSV lines and published output tables."""
