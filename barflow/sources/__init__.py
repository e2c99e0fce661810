"""Readers: tables, landed JSON documents, CSV, and message topics landed as files."""
