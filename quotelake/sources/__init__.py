"""Readers and writers: source tables, the CSV landing layer, Silver, Gold, exports."""
