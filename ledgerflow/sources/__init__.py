"""Readers for landed topic tables and writers for keyed outputs."""
