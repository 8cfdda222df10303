"""Data quality audits of rejected rows and of invalid data that passes cleaning."""
