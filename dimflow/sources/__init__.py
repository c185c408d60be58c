"""Readers for the tables and topics the jobs consume."""
