"""Data quality audits for raw messages, staged events and the star schema."""
