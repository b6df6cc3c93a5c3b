"""Readers for the retail and shop tables, and the snapshot storage they write to."""
