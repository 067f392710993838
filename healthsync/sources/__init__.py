"""Readers: raw tables, health-system documents and relational sources."""
