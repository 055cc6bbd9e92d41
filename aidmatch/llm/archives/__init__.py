"""WACZ web archives: ZIP packages containing WARC records and their CDXJ index."""
