"""Readers and writers: the table folder, report archives, landed text and report sinks."""
