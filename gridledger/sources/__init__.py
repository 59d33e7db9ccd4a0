"""Readers and writers at the edges: CSV landing files, the mailbox export, stored tables."""
