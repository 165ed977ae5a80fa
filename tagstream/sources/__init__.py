"""Readers and writers: the table folder, message topics and the post store."""
