"""Readers for dumps, exports and directories, plus table storage."""
