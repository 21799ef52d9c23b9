"""Record sources, envelope parsing and table storage."""
