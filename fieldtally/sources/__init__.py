"""Readers and writers: delivered files, table folders, the versioned store and export formats."""
