"""Readers and writers: landing files, stored tables, exports and audit records."""
