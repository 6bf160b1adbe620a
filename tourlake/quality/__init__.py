"""Data quality checks that gate publication, and warehouse health reports."""
