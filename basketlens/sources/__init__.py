"""Readers, schema checks, the order cleaning job and table writers."""
