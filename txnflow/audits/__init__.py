"""Audits for data loss, duplication and corruption between export and receiver."""
