"""Batch operators over edge tables and item tables."""
