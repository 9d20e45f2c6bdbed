"""Readers and writers for drop folders, stored tables and published exports."""
